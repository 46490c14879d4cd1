"""Token encoding, entropy coding, packing plans and signatures without Spark."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postflow.llm import rans
from postflow.llm.fingerprints import edit_distances, fingerprints, likeness
from postflow.llm.packing import plan_bins
from postflow.llm.pages import main_text, minimum_cut
from postflow.llm.repeats import front_code, merge_runs
from postflow.llm.storage import tokenizer_path
from postflow.llm.tokens import encoder
from tests.llm.texts import odd_texts


PLAIN = Tokenizer.from_file(tokenizer_path())


def same_ids(texts):
    ids, bounds = encoder(tokenizer_path()).encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == PLAIN.encode(text or "", add_special_tokens=False).ids


def test_piecewise_ids_equal_the_librarys():
    same_ids([t for _, t in odd_texts()])
    same_ids(["a <|endoftext|> b", "  a", "a  ", "it's 'em", "\n\nBar", "a \n b\t\tc", "  x   y", "5a5 a5!", "é!é ' é"])
    same_ids([])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=" \n\tab1!'é s", max_size=12), max_size=5))
def test_piecewise_ids_equal_the_librarys_on_any_white_space(texts):
    same_ids(texts)


@pytest.mark.parametrize("n", [0, 1, 63, 65, rans.BLOCK_IDS, rans.BLOCK_IDS * 2 + 17])
def test_entropy_coding_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 1 << 31).astype(np.uint32)
    data = rans.encode(ids)
    assert rans.count(data) == n
    assert (rans.decode(data) == ids).all()
    if n > rans.BLOCK_IDS:
        assert (rans.decode(data, 1, 2) == ids[rans.BLOCK_IDS : 2 * rans.BLOCK_IDS]).all()
        assert len(data) < 4 * n


def test_damaged_segments_are_noticed():
    data = bytearray(rans.encode(np.arange(5000, dtype=np.uint32) % 97))
    data[-40] ^= 255
    with pytest.raises(rans.CorruptSegment):
        rans.decode(bytes(data))
    with pytest.raises(rans.CorruptSegment):
        rans.decode(b"no segment at all, but long enough to hold a header")


def fewest_bins(pieces, capacity):
    """The best packing by trying every bin for every piece."""
    best = len(pieces)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for k in {r: j for j, r in enumerate(rooms) if r >= pieces[i]}.values():
            place(i + 1, [*rooms[:k], rooms[k] - pieces[i], *rooms[k + 1 :]])
        place(i + 1, [*rooms, capacity - pieces[i]])

    place(0, [])
    return best


def test_packing_plans_hold_all_pieces_and_come_close_to_the_best():
    rng = random.Random(4)
    extra = 0
    for _ in range(150):
        capacity = rng.randint(5, 20)
        pieces = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 8))), reverse=True)
        counts = np.bincount(pieces, minlength=capacity + 1) if pieces else np.zeros(capacity + 1, dtype=int)
        bins = plan_bins(counts, capacity)
        held = np.zeros(capacity + 1, dtype=int)
        for n, contents in bins:
            assert n > 0 and sum(length * k for length, k in contents) <= capacity
            for length, k in contents:
                held[length] += n * k
        assert (held == counts).all()
        extra += sum(b.n for b in bins) - fewest_bins(pieces, capacity)
    assert extra <= 3


def test_edit_distances_equal_the_plain_ones():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(0)
    left = ["".join(rng.choice("ABC/") for _ in range(rng.choice([0, 1, 7, 63, 64]))) for _ in range(120)]
    right = left[11:] + left[:11]
    assert edit_distances(left, right).tolist() == [distance(a, b) for a, b in zip(left, right)]


def test_fingerprints_depend_on_the_text_alone():
    texts = [t for _, t in odd_texts()]
    together = fingerprints(pa.array(texts, pa.string())).to_pylist()
    assert together == [fingerprints(pa.array([t], pa.string()))[0].as_py() for t in texts]
    assert all(len(part) <= 64 for f in together for part in f.split(":")[1:])
    same, near, other = (likeness(pa.array([together[0]]), pa.array([together[i]]))[0] for i in (2, 1, 3))
    assert same == 1 and near > 0.7 > 0.4 > other


def test_runs_merge_to_sorted_order_with_common_prefixes():
    rng = np.random.default_rng(2)
    width = 12
    for n_runs in (1, 2, 3, 7):
        runs = [np.array(sorted(map(bytes, rng.integers(0, 2, (rng.integers(1, 40), width), dtype=np.uint8)))) for _ in range(n_runs)]
        rows = [np.array([list(r.ljust(width, b"\0")) for r in run], dtype=np.uint8) for run in runs]
        order, prefixes, merged = merge_runs([front_code(r) for r in rows], width)
        got = [bytes(r) for r in merged[order]]
        assert got == sorted(bytes(r) for run in rows for r in run)
        for i in range(1, len(got)):
            shared = next((k for k in range(width) if got[i][k] != got[i - 1][k]), width)
            assert prefixes[i] == shared
    assert len(merge_runs([], width)[0]) == 0


def test_minimum_cut_costs_least():
    rng = random.Random(3)
    for _ in range(400):
        n = rng.randint(1, 6)
        odds = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 1.5)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(labels):
            return (sum(abs(o) for o, label in zip(odds, labels) if (o > 0) != label)
                    + sum(w for a, b, w in edges if labels[a] != labels[b]))

        assert cost(minimum_cut(odds, edges)) == pytest.approx(min(map(cost, product([False, True], repeat=n))))


#: A page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Daily</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav>
<div class="cookie-notice">We use cookies, please accept them all now.</div>
<div id="content"><h2>A &amp; B</h2><p>First   part with a <a href="x">link</a>&nbsp;and
 more.<p>Ok.<div class="ad">Buy this now, it is cheap.</div><p>Last &lt;part&gt; &eacute;.</p>
<div class="comments"><p>Nice article, I liked it a lot, thank you very much!</p></div>
<form><label>Your mail address</label><input></form></div>
<aside>Other stories that you may like to read today.</aside><footer>&copy; Daily, all rights reserved.</footer>"""


def test_pages_keep_the_article_alone():
    assert main_text(PAGE) == "A & B\nFirst part with a link and more.\nOk.\nLast <part> é."
    assert main_text("<p>Plain page with a few words in it, and no more.<br>End.</p>") == "Plain page with a few words in it, and no more. End."
    for empty in (None, "", "   ", "<html>", "<script>never closed", "<!-- never closed", "<p a='", "<nav><a>x</a></nav>"):
        assert main_text(empty) == ""


@pytest.mark.parametrize("inside,kept", [
    ('<svg width="1" d="a>b"/>', ""), ("<svg><path/></svg>", ""), ("<title-bar>Bar.</title-bar>", "Bar."), ("<button-row></button-row>", ""),
    ('<p class="share-price">The price rose.</p><div class="follow-up">More came.</div><i id="search-results">Found.</i>', "The price rose.\nMore came.\nFound."),
    ('<div class="share-buttons">Share this with all the people that you know.</div><div class="relatedPosts">Read more stories, as many as you can.</div>', ""),
    ("<ul><li>Eggs<li>Milk<li>Two spoons</ul><h2>Method</h2>", "Eggs\nMilk\nTwo spoons\nMethod"),
])
@pytest.mark.parametrize("around", ["<article>{}</article>", "<nav><a href=a>Home</a></nav><div>{}</div><ul><li><a href=a>More</a></ul>"])
def test_articles_stay_whole(around, inside, kept):
    # Pages made up for the test. Names of boilerplate mean less inside an article than beside it.
    if "class" in inside and "article" not in around:
        return
    text = "A paragraph of the article that has quite a few words in it, as usual."
    found = main_text(around.format(f"<p>{text}</p>{inside}<p>{text}</p>"))
    assert found == "\n".join(filter(None, [text, kept, text]))
