from voltaic.llm.chat import chat_transcripts
from voltaic.llm.jobs import URL_RULES
from voltaic.llm.url_filters import judge_urls, prefix_rule, split_url

URLS = {
    "http://www.Example.ORG/es/1": ("example.org/es/", "block"), "http://example.org/en/12": ("example.org/en/1", "block"),
    "http://example.org/en/2": ("org/", "allow"), "http://badexample.org/es/": ("org/", "allow"),
    "http://example.org": (None, "allow"), "http://a.com/fr/x": ("com/fr/", "allow"), "http://com/de/": ("com/de/", "block"),
    "http://a.com/DE/": (None, "allow"), "http://a.com/en/?x=/de/": (None, "allow"), "http://x.com?u=http://com/de/": (None, "allow"),
    "//a.com/de/": (None, "allow"), "": (None, "allow"), None: (None, "allow"), "x://": (None, "allow"),
    "ftp://b.a.com/de/?q#f": ("com/de/", "block"), "http://www.spam-farm.example.com/en/1": (None, "block"),
    "http://www.spam-farm.example.com/fr/1": ("com/fr/", "allow"), "http://ÀB.com:80/de/": (None, "allow"),
}


def test_url_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*URLS] * 2)], "page_id long, url string, host string")
    rows = judge_urls(pages, URL_RULES).collect()
    assert len(rows) == 2 * len(URLS)
    for r in rows:
        url = [*URLS][r.page_id % len(URLS)]
        assert (r.rule, r.verdict) == URLS[url], url
        assert (r.host, r.path) == split_url(url)
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_url_parts():
    assert split_url("HTTP://User@Ab.ÀC:80/P/a?b#c") == ("user@ab.Àc:80", "/P/a")
    assert split_url("http://a#b/c") == ("a", "") and split_url("a.b/c") == ("", "")


def test_unfinished_path_token_is_no_literal():
    assert prefix_rule("example.org/en/1", "block").tokens == ("example", "org", "en")


def test_snapshots_collapse(spark):
    # Chat turns made up for the test.
    a = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", None)]
    talks = {1: a[:2], 2: a, 3: a[:3], 4: a, 5: [("user", "hi"), ("assistant", "no")], 6: a[1:], 7: [(None, "")]}
    rows = [(c, t, role, text, 0) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position int")
    got = {(r.conv_id, r.part): r for r in chat_transcripts(turns, turns_per_part=3).collect()}
    assert sorted(got) == [(2, 0), (2, 1), (5, 0), (6, 0), (7, 0)]
    assert got[2, 0].n_turns == 4
    assert got[2, 0].text + got[2, 1].text == "".join(
        f"<|im_start|>{role}\n{text or ''}<|im_end|>\n" for role, text in a)
    assert got[7, 0].text == "<|im_start|>unknown\n<|im_end|>\n"
    assert chat_transcripts(turns.limit(0)).count() == 0
