"""A small sample of student records with a recorded changelog of running means."""

from __future__ import annotations

from tidewater.plans.scores import student_avg_changelog_of, student_top2_scores_of

# (id, name, score, event time in s) in arrival order; arrival position is the line number.
SAMPLE = """Stu_1,Selina,78.9,1587717513
Stu_1,Selina,75.6,1587718514
Stu_2,Bob,68.3,1587718148
Stu_2,Bob,72.3,1587718146
Stu_3,Mary,65.8,1587718499
Stu_4,Scary,45.3,1587718859
Stu_4,Scary,65.3,1587719759
Stu_5,Gusty,99.9,1587718569
Stu_6,Elsa,81.7,1587718175
Stu_7,Ubunt,78.6,1587718184
Stu_2,Bob,87.4,1587718168
Stu_1,Selina,81.9,1587718515
Stu_1,Selina,91.2,1587718193
Stu_1,Selina,92.0,1587718201
Stu_1,Selina,98.4,1587718200
Stu_4,Scary,75.3,1587718989
Stu_4,Scary,62.4,1587719852
Stu_4,Scary,75.3,1587728859
Stu_6,Elsa,81.7,1587712175
Stu_6,Elsa,85.7,1587718225"""

# Recorded changelog: (is_add, id, mean), in emission order.
RECORDED = [
    (True, "Stu_1", 78.9), (False, "Stu_1", 78.9), (True, "Stu_1", 77.25), (True, "Stu_2", 68.3),
    (False, "Stu_2", 68.3), (True, "Stu_2", 70.3), (True, "Stu_3", 65.8), (True, "Stu_4", 45.3),
    (False, "Stu_4", 45.3), (True, "Stu_4", 55.3), (True, "Stu_5", 99.9), (True, "Stu_6", 81.7),
    (True, "Stu_7", 78.6), (False, "Stu_2", 70.3), (True, "Stu_2", 76.0), (False, "Stu_1", 77.25),
    (True, "Stu_1", 78.8), (False, "Stu_1", 78.8), (True, "Stu_1", 81.9), (False, "Stu_1", 81.9),
    (True, "Stu_1", 83.92), (False, "Stu_1", 83.92), (True, "Stu_1", 86.33333333333333),
    (False, "Stu_4", 55.3), (True, "Stu_4", 61.96666666666666), (False, "Stu_4", 61.96666666666666),
    (True, "Stu_4", 62.074999999999996), (False, "Stu_4", 62.074999999999996), (True, "Stu_4", 64.72),
    (False, "Stu_6", 81.7), (True, "Stu_6", 83.03333333333335),
]

SCHEMA = "seq long, stu_id string, name string, score double, ts_s long"


def _sample(spark):
    rows = []
    for i, line in enumerate(SAMPLE.splitlines(), start=1):
        sid, name, score, ts = line.split(",")
        rows.append((i, sid, name, float(score), int(ts)))
    return spark.createDataFrame(rows, SCHEMA)


def test_mean_changelog_reproduces_the_recording(spark):
    got = student_avg_changelog_of(_sample(spark)).collect()
    ordered = sorted(got, key=lambda r: (r.seq, r.is_add))
    assert len(ordered) == len(RECORDED) == 31
    for r, (is_add, sid, mean) in zip(ordered, RECORDED):
        assert (r.is_add, r.stu_id) == (is_add, sid)
        assert abs(r.avg_score - mean) < 1e-9


def test_top_two_per_student(spark):
    got = sorted((r.stu_id, r.rank, r.score) for r in student_top2_scores_of(_sample(spark)).collect())
    assert len(got) == 14
    assert ("Stu_1", 1, 98.4) in got and ("Stu_1", 2, 92.0) in got
    assert ("Stu_4", 1, 75.3) in got and ("Stu_4", 2, 75.3) in got
    assert ("Stu_3", 2, 0.0) in got
