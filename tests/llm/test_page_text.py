"""Main text of web pages: how pages are read, and the labeller's accuracy on pages it has not seen."""

from __future__ import annotations

import random

import pytest

from jobtide.llm import page_text


def _words(r, n):
    return " ".join(r.choice("sun river stone walk green letter house winter paper light road bird glass".split()) for _ in range(n)).capitalize() + "."


BESIDE = [
    '<nav><ul><li><a href="/">{}</a></li><li>{}</li></ul></nav>', '<div class="sidebar"><h3>{}</h3><p>{}</p></div>', '<div id="cookie-notice">{} {}</div>',
    "<aside>{}<p>{}</p></aside>", '<section class="comments"><p>{}</p><p>{}</p></section>', '<div class="ad">{} {}</div>', "<form><label>{}</label> {}</form>",
]


def _page(r):
    """An invented page and its main text."""
    paragraphs = [_words(r, r.randint(8, 60)) for _ in range(r.randint(2, 8))]
    beside = [r.choice(BESIDE).format(_words(r, 2), _words(r, r.randint(2, 12))) for _ in range(4)]
    main = "".join(f"<p>{p[:9]}<b>{p[9:20]}</b>{p[20:]}</p>" for p in paragraphs)
    tag = r.choice(['<article>{}</article>', '<div class="content">{}</div>', '<main>{}</main>'])
    body = "<header><p>Site</p></header>" + "".join(beside[:2]) + tag.format(main) + "".join(beside[2:]) + "<footer>&copy; Site</footer>"
    return f"<html><head><title>x</title><script>var a='<p>';</script></head><body>{body}</body></html>", " ".join(paragraphs)


def test_blocks():
    page = "a&amp;b<br>c <i>d</i>e<p>x\n y<p>z<script>if (a < b) {}</script><!-- <p>no</p> --><div>&eacute; &#x41;</div><style>"
    assert [t for _, t in page_text.blocks(page)] == ["a&b c de", "x y", "z", "é A"]
    assert list(page_text.blocks("")) == [] and [t for _, t in page_text.blocks("1 < 2 > 0")] == ["1 < 2 > 0"]
    assert [t for _, t in page_text.blocks("<p>" * 3000 + "deep" + "<" * 3000)] == ["deep" + "<" * 3000]


@pytest.mark.parametrize(
    ("page", "want"),
    [
        ("<head><title>a <p> b</title><meta charset='x'><script>'<body>'</script><body><p>c</p>", ["c"]),
        ("<html><head>\n<title>a</title><link href=x><div>b</div><p>c", ["b", "c"]),
        ("<head>a<title>b</title></head><p>c", ["c"]),
        ("<header>a</header><p>b", ["a", "b"]),
        ("<p>a</p><svg/><p>b</p><svg><title>c</title><svg>d</svg>e</svg><p>f", ["a", "b", "f"]),
        ("<p>a</p><button>b<p>c</p><button>d</button><p>e", ["a", "b", "c", "e"]),
        ("<p>a</p><select><option>b</select><textarea>c<p>d", ["a", "c", "d"]),
        ("<p>a</p><style>b<p>c", ["a"]),
    ],
)
def test_elements_without_an_end_tag_hide_no_text(page, want):
    assert [t for _, t in page_text.blocks(page)] == want


@pytest.fixture(scope="module")
def pages(spark):
    r = random.Random(2)
    return [_page(r) for _ in range(400)]


@pytest.fixture(scope="module")
def labeller():
    """Trained on plain articles, without comments or unknown containers."""
    r = random.Random(4)
    main = lambda: "".join(f"<p>{_words(r, r.randint(8, 60))}</p>" for _ in range(r.randint(2, 8)))
    return page_text.train([f"<body>{BESIDE[0].format(_words(r, 1), _words(r, 1))}<article>{main()}</article><footer>{_words(r, 4)}</footer>" for _ in range(200)])


def test_text_of_unseen_pages(spark, pages):
    rows = [(i, f"u{i}", p) for i, (p, _) in enumerate(pages)] + [(1000, None, None), (1001, "", ""), (1001, "", ""), (None, "u", "<p>x</p>")]
    out = page_text.extract_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string"), sample_pages=200).collect()
    assert len(out) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in out)
    text = {r["page_id"]: r["text"] for r in out}
    right = sum(text[i] == want for i, (_, want) in enumerate(pages))
    assert right >= 0.97 * len(pages)
    assert text[1000] == text[1001] == ""


COMMENTS = [
    '<div class="comments"><h3>{}</h3><div class="comment"><p>{}</p></div></div>', '<section id="comments"><ol class="comment-list"><li>{}</li><li>{}</li></ol></section>',
    '<ul class="replies"><li class="reply"><p>{}</p></li><li><p>{}</p></li></ul>', "<aside><p>{}</p></aside><footer>{}</footer>",
]


@pytest.mark.parametrize("container", ["<article>", '<div class="stone-q">', '<div class="page-wrap"><div class="row"><div class="col-md-8 walk">', ""])
@pytest.mark.parametrize("comments", [True, False])
def test_comments_and_unknown_containers(labeller, container, comments):
    r = random.Random(3)
    right = 0
    for _ in range(100):
        paragraphs = [_words(r, r.randint(8, 60)) for _ in range(r.randint(2, 8))]
        main = "".join(f"<p>{p}</p>" for p in paragraphs) + (r.choice(COMMENTS).format(_words(r, 4), _words(r, r.randint(3, 50))) if comments else "")
        end = "</article>" if "article" in container else "</div>" * container.count("<div")
        page = f"<body><header>Site</header>{BESIDE[0].format(_words(r, 1), _words(r, 1))}{container}{main}{end}<footer>{_words(r, 5)}</footer>"
        paths, texts = map(list, zip(*page_text.blocks(page), strict=True))
        right += [t for t, kept in zip(texts, labeller.label([(paths, texts)])[0], strict=True) if kept] == paragraphs
    assert right >= 97


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_text.extract_text(spark, none).count() == 0


def test_gradients_equal_differences():
    r = page_text.np.random.default_rng(0)
    model = page_text.BlockLabeller()
    model.p = {k: v.astype("f8") for k, v in model.p.items()}
    x = r.standard_normal((4, 3, page_text.PATH_SIZE + page_text.WORD_SIZE + 1))
    mask = page_text.np.arange(4)[:, None] < page_text.np.array([4, 2, 3])
    y, weight = (r.random((4, 3)) < 0.5).astype("f8"), mask.astype("f8")

    def loss():
        p = model.scores(x, mask)
        return -((y * page_text.np.log(p) + (1 - y) * page_text.np.log(1 - p)) * weight).sum() / weight.sum()

    for name, g in model.gradients(x, mask, y, weight).items():
        at = tuple(r.integers(0, n) for n in g.shape)
        old, step = model.p[name][at], 1e-4
        model.p[name][at] = old + step
        high = loss()
        model.p[name][at] = old - step
        assert abs((high - loss()) / (2 * step) - g[at]) < 1e-3 * max(1, abs(g[at]))
        model.p[name][at] = old
