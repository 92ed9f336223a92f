"""Main text, URL verdicts and archives of made-up pages."""

import gzip
import hashlib
from fnmatch import fnmatchcase

import numpy as np
from hypothesis import given, settings, strategies as st

from supportlens.llm import extraction, jobs, url_filter, warc


def test_main_text_is_the_article():
    page = (
        "<title>T</title><nav><a>Menu</a></nav><div class='cookie-notice'>Agree <div>now</div></div><article><h1>A &amp; B</h1>"
        "<p>one\n two<br>three<script>x='</p>'</script><p>Sh<div class=comments><p>first!</div></article><footer>&copy;</footer><p"
    )
    assert extraction.main_text(page) == "A & B\none two three\nSh"
    long = "word " * 40
    assert extraction.main_text(f"<ul><li><a>Home</a></ul><p>{long}<p>{long}<ul><li><a>Next</a></ul>") == "\n".join([long.strip()] * 2)
    assert extraction.main_text("") == extraction.main_text("<p") == ""


STORY = [f"Part {i} of a story " + "goes on and on " * 9 + "." for i in range(3)]
PARAGRAPHS = "".join(f"<p>{part}</p>" for part in STORY)


def test_story_beside_teaser_cards():
    cards = "".join(f"<article><h3><a href='/{i}'>Teaser {i}</a></h3><p>In short, card {i}.</p></article>" for i in range(4))
    for page in (f"{cards}<div>{PARAGRAPHS}</div>{cards}", f"<main>{cards}<div>{PARAGRAPHS}</div></main>"):
        found = extraction.main_text(page)
        assert [part for part in STORY if part in found] == STORY
    assert extraction.main_text(f"{cards}<div>{PARAGRAPHS}</div>{cards}") == "\n".join(STORY)


def test_wrappers_named_like_furniture_keep_their_story():
    comments = "<div class='comments'><p>Nice one, thanks.</p></div>"
    for page in (
        f"<div class='content-sidebar-wrap'><article>{PARAGRAPHS}</article></div>",
        f"<article class='post comments-open'>{PARAGRAPHS}{comments}</article>",
        f"<div id='social-page'>{PARAGRAPHS}{comments}</div>",
    ):
        assert extraction.main_text(page) == "\n".join(STORY)


def test_names_that_only_contain_a_furniture_word():
    for name in ("related-work", "share-price", "death-notice", "nav-theory", "commentary"):
        page = f"<article>{PARAGRAPHS}<section class='{name}'><p>Kept.</p></section></article>"
        assert extraction.main_text(page) == "\n".join([*STORY, "Kept."]), name
    for name in ("related-posts", "share-buttons", "cookie_notice", "site-footer", "ad", "post ad-slot-3", "comments"):
        page = f"<article>{PARAGRAPHS}<section class='{name}'><p>Gone.</p></section></article>"
        assert extraction.main_text(page) == "\n".join(STORY), name


def test_short_lines_of_an_article():
    advert = "<div class='ad'>Buy now</div>" * 4
    assert extraction.main_text(f"<article>{PARAGRAPHS}{advert}<p>Done.</p></article>") == "\n".join([*STORY, "Done."])
    assert extraction.main_text("<nav>Menu</nav><article>Done</article>") == "Done"
    assert extraction.main_text("<article><a href='/'>All linked</a></article>") == "All linked"


def test_pages_without_an_article_element():
    title, link = "<header><h1>Title</h1></header>", "<p><a href='/study'>The study itself</a></p>"
    assert extraction.main_text(f"{title}{PARAGRAPHS}{link}<p>The end.</p>") == "\n".join(["Title", *STORY, "The study itself", "The end."])
    for footer in ("<div>All rights reserved</div>", "<div><a>Terms</a> <a>Privacy</a></div>", "<p><a>Terms</a> <a>Privacy</a></p>"):
        assert extraction.main_text(f"<header><a href='/'>Site</a></header>{PARAGRAPHS}{footer}") == "\n".join(STORY)
    blocks = "".join(f"<div>{part}</div>" for part in [*STORY, "The end."])
    assert extraction.main_text(blocks) == "\n".join([*STORY, "The end."])


def test_very_long_and_empty_pages(spark):
    story = "word " * 400_000
    pages = spark.createDataFrame([(1, f"<article><p>{story}</article>"), (2, ""), (3, None)], "page_id long, html string")
    found = {r.doc.page_id: (r.text, r.n_chars) for r in extraction.extract_text(pages).collect()}
    assert found == {1: (story.strip(), len(story) - 1), 2: ("", 0), 3: ("", 0)}
    assert extraction.extract_text(pages.limit(0)).count() == 0


@settings(max_examples=200)
@given(st.lists(st.text("ab*?", max_size=40), min_size=1, max_size=5), st.lists(st.text("ab", max_size=9), max_size=5))
def test_globs_match_like_a_plain_matcher(globs, texts):
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    found = url_filter.GlobSet([g.encode() for g in globs]).matches(data, np.cumsum([0, *map(len, texts)]))
    assert found.tolist() == [[fnmatchcase(t, g) for g in globs] for t in texts]


def test_longest_rule_decides(spark):
    urls = ["http://WWW.example.com/en/x?q", "http://a.example.com/en/", "http://example.org/a.example.com/en/", "https://x.net/fr/1#a",
            "http://free-bets.org", "http://free-bets.com/", "no address", None, "http://xnet/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.doc.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, jobs.URL_RULES, jobs.BLOCKED_HOSTS).collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), (None, "allow"), ("net/fr/", "block"),
        (None, "block"), ("com/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]


def test_archives_round_trip(spark, scratch):
    same = "<p>é" * 50
    pages = [(3, "u", same), (1, "u\r\nx", same), (2, None, None), (4, "u", "short"), (5, "u", "short"), (None, "u", same), (6, "u", "WARC/1.1\r\n\r\n\r\n" * 9)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    wanted = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        copy = html == same and page_id != 1
        wanted.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if copy else "response", 1 if copy else None))
    assert sorted(map(tuple, jobs.archived_pages(spark, scratch).collect()), key=repr) == sorted(wanted, key=repr)


def test_salvage_goes_on_after_damage():
    """Archives that are damaged on purpose."""
    parts = [b"WARC/1.0\r\nWARC-Record-ID: %d\r\nContent-Length: 4\r\n\r\nab%d.\r\n\r\n" % (i, i) for i in range(1, 5)]
    parts = [p.replace(b"Length: 4", b"Length: %d" % len(b"ab1.")) for p in parts]
    for pack in (bytes, gzip.compress):
        packed = [pack(p) for p in parts]
        damaged = packed[0] + packed[1][:-9] + packed[2] + b"junk" + packed[3]
        found = list(warc.salvage(damaged))
        assert [r.headers["warc-record-id"] for r in found if not r.problem] == ["1", "3", "4"]
        assert [(r.offset, r.n_bytes) for r in found if r.problem] == [
            (len(packed[0]), len(packed[1]) - 9), (damaged.index(b"junk"), 4),
        ]
