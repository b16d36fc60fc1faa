"""Reading of HTML pages: elements end where their tags say, whatever stands between. All pages are made up."""

from courtlens.functions.pages import extract_bio_facts, extract_dataset_links, extract_directory_entries


def pages(spark, *htmls):
    return spark.createDataFrame(list(enumerate(htmls)), "page_id long, html string")


def entries(spark, *htmls):
    return {r.name: r.bio for r in extract_directory_entries(pages(spark, *htmls)).collect()}


def test_blocks_end_with_their_own_closing_tag(spark):
    html = ("<section data-answer='x' class='item faq-questions open'><div><p></p></div><p>Judge <b>An</b>n\n Lee</p></section>"
            "<p>not part of it</p>"
            "<div id=x class=faq-answers><div title='a > b'><p>First <i>word</i>s,</p></div><!-- <p>no</p> --><p>then\n more.</p></div><p>after</p>")
    assert entries(spark, html) == {"Ann\n Lee": "First words, then more."}


def test_incomplete_pairs_and_repeated_names(spark):
    def pair(anchor, name, bio):
        return f'<div class="faq-questions" data-answer="{anchor}"><p>{name}</p></div><div class="faq-answers" id="{anchor}">{bio}</div>'

    first = pair("a", "Judge Kim Poe", "<p>old</p>") + pair("b", " ", "<p>nobody</p>") + pair("c", "Lou Roe", "")
    second = pair("a", "Kim Poe", "<p>new</p>") + '<div class="faq-questions" data-answer="z"><p>No Answer</p></div>'
    assert entries(spark, first, second, "", "<p>plain</p>") == {"Kim Poe": "new", "Lou Roe": ""}


def test_links_with_any_quotes(spark):
    html = ("<a href='/x.csv'>One</a><a name=top>csv</a><A class=b HREF=/download/2>T<b>w</b>o </A><a href=\"/d/1\"><img alt='>'></a>"
            '<a href="/d/2?a=1&amp;b=2">Set</a><a href="/page">Data extract</a><a href="/other">Other</a>')
    got = {r.pos: (r.text, r.href, r.kind) for r in extract_dataset_links(pages(spark, html)).collect()}
    assert got == {0: ("One", "/x.csv", "download"), 1: ("Two", "/download/2", "download"), 3: ("Set", "/d/2?a=1&amp;b=2", "catalogue"),
                   4: ("Data extract", "/page", "download")}


def test_appointers_and_dates_are_read_word_by_word(spark):
    bios = {
        "Was appointed by the court. Later reappointed by GOV. Ann O'Hara, appointed by Mayor Jo Ann-Marie Fox.": ("Mayor Jo Ann", None),
        "appointed by President Al B Cy": (None, None),
        "(elected On in may 7 2001.": (None, "elected On in may 7 2001"),
        "joined June 5, 19 and appointed June 15, 1999": (None, "appointed June 15, 1999"),
        "": (None, None),
    }
    rows = extract_bio_facts(spark.createDataFrame([(b,) for b in [*bios, None]], "bio string")).collect()
    assert {r.bio: (r.appointed_by, r.date_start) for r in rows} == bios | {None: (None, None)}
