"""Word arrays, host-level quality rules and URL rules against plain loops."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa

from tidewater.llm.host_rules import judge, text_counts
from tidewater.llm.url_rules import judge_urls, site_rule, word_rule
from tidewater.llm.words import words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n ", "a", "a b c a b c", "x y\nx y\n\n \nx y ", "é #1 <b> 漢字\u00a0z", "a\x85b \x1fc", "b " * 40, "Ab aB", "one two three one two"]


def plain(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    marked = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
            len(lines) - len(set(lines)), len(marked)]


def test_words_match_the_pattern():
    array = pa.array(["skipped", *TEXTS]).slice(1)
    words = words_of(array)
    found = [[] for _ in TEXTS]
    ends = [0]
    for t in TEXTS:
        ends.append(ends[-1] + len((t or "").encode()))
    data = "".join(t or "" for t in TEXTS).encode()
    for t, i, j in zip(words.text, words.start, words.end):
        found[t].append(data[i:j].decode())
    assert found == [WORD.findall(t or "") for t in TEXTS]
    same = {}
    for code, i, j in zip(words.code, words.start, words.end):
        assert same.setdefault(int(code), data[i:j]) == data[i:j]
    assert len(same) == len({w for t in TEXTS for w in WORD.findall(t or "")})
    lower = words_of(pa.array(["Ab", "aB", "ab"]), lower=True).code
    assert len(set(lower.tolist())) == 1


def test_counts_match_plain_loops():
    counts = text_counts(pa.array(TEXTS))
    assert [list(map(int, r)) for r in zip(*counts.values())] == [plain(t) for t in TEXTS]


def test_hosts_decide_with_their_documents(spark):
    good = " ".join(f"w{i}" for i in range(60))
    odd = good + " #" * 7
    rows = ([(i, good + str(i), "fine", 0) for i in range(200)] + [(300, odd, "fine", 0), (301, odd, "mixed", 0), (302, good, "mixed", 0)]
            + [(400 + i, "short", "bad", 0) for i in range(50)] + [(500, good, "bad", 0), (600, good, None, 0), (601, None, None, 0)])
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, host int")
    got = {r.doc_id: r for r in judge(docs).collect()}
    assert len(got) == len(rows)
    kept = {k for k, r in got.items() if r.kept}
    assert kept == {*range(200), 300, 302, 600}
    assert judge(docs.where("false")).count() == 0


def test_longest_url_rule_wins(spark):
    rules = [site_rule("net/", "block"), site_rule("example.net/en/", "allow"), site_rule("org/fr/a", "block"), word_rule("free-bets")]
    cases = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.net/EN": ("a.net", "/EN", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://xnet/": ("xnet", "/", None, "allow"),
        "x://org/fr/abc#f": ("org", "/fr/abc", "org/fr/a", "block"),
        "x://my.free-bets.com/p": ("my.free-bets.com", "/p", None, "block"),
        "x://free-betsy.com/p": ("free-betsy.com", "/p", None, "allow"),
        "net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "a?b://c.net/d://e": ("c.net", "/d://e", "net/", "block"),
    }
    pages = spark.createDataFrame([(u, "old", 1) for u in cases] * 2, "url string, verdict string, token int")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(cases)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == cases
    assert judge_urls(pages.where("false"), rules).count() == 0
