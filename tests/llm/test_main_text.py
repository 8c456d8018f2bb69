"""Test main text extraction on synthetic pages with layouts not seen during training."""

import html
import re

import numpy as np
import pytest

from reelrank.llm.jobs import page_texts, read_table
from reelrank.llm.kernels.lstm import BiLstm
from reelrank.llm.kernels.markup import extract_text_nodes
from reelrank.llm.kernels.ragged import Ragged, lengths_to_offsets
from reelrank.llm.main_text import train_block_labeller
from tests.llm.corpus import apply_to_texts, generate_text, read_pandas_table

ONE = generate_text(40, 1)
TWO = generate_text(55, 2)
OTHER = generate_text(45, 3)
MENU = "".join(f'<li><a href="/{n}?a>b">Topic {n}</a>' for n in range(5))
PAGES = {
    "landmarks": f"""<header><h1>Site</h1><nav><ul>{MENU}</ul></nav></header><main><article>
        <header><h1>Title</h1><p>By someone</header><p>{ONE}<div class="ad-slot">Buy now</div>
        <p>{TWO}<footer>Tags</footer></article><section id="comments"><article><p>{OTHER}
        </article></section></main><aside><p>{OTHER}</aside><footer>Imprint</footer>""",
    "classes": f"""<body class="sidebar-left"><div id="cookieNotice"><p>{OTHER}</div>
        <div class="page has-sidebar"><div class="entry-content"><h2>Title</h2><div>{ONE}</div>
        <p hidden>{OTHER}<p>{TWO}<form><label>Mail</label><button>Send</button></form></div>
        <div class="sidebar"><p>{OTHER}</div><div class="comment-body"><p>{OTHER}</div></div>""",
    "no_names": f"""<body><div><ul>{MENU}</ul></div><div><h1>Title</h1><p>{ONE}<p>{TWO}</div>
        <div><ul>{MENU}</ul></div><div><span>Made in 2024</span></div>""",
    "unnamed_comments": f"""<body><div><p>{generate_text(15, 4)}</p><a href="/ok">Agree</a></div><div>
        <div><h1>Title</h1><p>{ONE}<p>{TWO}</div><div><h3>Readers</h3>
        <div><b>Kim</b><p>{OTHER}</div><div><b>Sam</b><p>{generate_text(20, 5)}</div></div></div>""",
}


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return train_block_labeller(read_table(spark, small_dir, "pages"))


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(spark, labeller, layout):
    assert apply_to_texts(spark, labeller.main_text, [PAGES[layout]]) == [
        f"Title\n{ONE}\n{TWO}"
    ]


def test_handles_html_entities_whitespace_and_inline_markup(spark, labeller):
    page = """<title>No</title><article><h1> A &amp;lt;\n B&nbsp;&#233;</h1><!-- <p>no -->
        <p>un<b>broken</b> <i>words</i><br>go on, 1 < 2<script>x = "</p>"</script>.
        <p>Again<p>Again"""
    expected = "A &lt; B é\nunbroken words go on, 1 < 2.\nAgain\nAgain"
    assert apply_to_texts(spark, labeller.main_text, [page]) == [expected]


def test_handles_edge_case_pages(spark, labeller):
    lines = [generate_text(12, n) for n in range(6_000)]
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(lines)}</article><footer>End</footer>"
    deep_page = f"<article>{'<div>' * 20_000}<p>{ONE}"
    pages = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        "<a href='",
        deep_page,
        deep_page,
        long_page,
    ]
    assert apply_to_texts(spark, labeller.main_text, pages) == [
        *[""] * 4,
        ONE,
        ONE,
        "\n".join(lines),
    ]


def test_decodes_very_long_numeric_character_references():
    page = f"&#{'0' * 5_000}65;&#{'9' * 5_000};&#66;"
    assert [node.text for node in extract_text_nodes(page)] == ["A�B"]


def test_training_on_empty_table(spark):
    baseline_labeller = train_block_labeller(spark.createDataFrame([], "html string"))
    assert apply_to_texts(spark, baseline_labeller.main_text, [PAGES["landmarks"]]) == [
        f"Title\n{ONE}\n{TWO}"
    ]
    assert apply_to_texts(spark, baseline_labeller.main_text, []) == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(5, 3, rng)
    network.weights = {
        name: rng.normal(size=w.shape) for name, w in network.weights.items()
    }
    batch = Ragged(rng.normal(size=(9, 5)), lengths_to_offsets([2, 0, 4, 3]))
    labels = rng.random(9)

    def compute_loss() -> float:
        logits = network.logits(batch)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(batch, labels).items():
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        network.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            np.vdot(gradient, perturbation), rel=1e-3
        ), name


def test_logits_use_bidirectional_context_within_sequence_only():
    rng = np.random.default_rng(1)
    network = BiLstm(4, 8, rng)
    features = rng.normal(size=(7, 4))
    logits_before = network.logits(Ragged(features, lengths_to_offsets([2, 5])))
    features[4] += 5
    changed = (
        network.logits(Ragged(features, lengths_to_offsets([2, 5]))) != logits_before
    )
    assert changed.tolist() == [False] * 2 + [True] * 5


def test_extraction_on_sample_data(spark, large_dir):
    pages = (
        page_texts(spark, large_dir)
        .toPandas()
        .merge(read_pandas_table(large_dir, "pages"))
    )
    for page in pages.itertuples():
        blocks = re.split(
            "<.*?>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        lines = [
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        ]
        assert (page.text, page.n_chars) == ("\n".join(lines), len(page.text))
