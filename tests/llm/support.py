"""Small synthetic corpora and helpers for the LLM tests."""

import random
import re
import string
import tracemalloc

import pyarrow as pa

from coverbook.llm.arrays import RaggedArray

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Operator output and internal column names that may collide with a caller's columns.
CONFLICTING_COLUMNS = """
    row node score words count bucket digest ids start lang_pred quality_score piece_ids kept
    identity _salt section code fetch""".split()


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "12 34 ?!"),
    (5, "One  more\n\nline's end, then\xa0this    one  "),
    (5, "One  more\n\nline's end, then\xa0this    one  "),
    (5, "Another text under the same id"),
    (None, "A text without an id"),
    (-7, "日本語のテキスト 😀 é́ \x00 ▁marks▁ <|endoftext|> <s> \U0010ffff Привет мир"),
    (8, prose(0, 200_000)),
    (9, "a" * 5000),
]


def make_docs_df(spark, records, clashing=False):
    docs_df = spark.createDataFrame(records, "doc_id long, text string").coalesce(2)
    extra_columns = (
        f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"] if clashing
    )
    return docs_df.selectExpr("*", *extra_columns)


def to_ragged_bytes(texts):
    return RaggedArray.from_binary(pa.array(texts, pa.string()))


def tokenize_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def measure_memory_per_byte(func):
    """Return the increase in peak NumPy and Python memory per additional byte of one long text."""
    base_text, peaks = prose(0, 20_000) * 20, []
    for text in (base_text, base_text * 2):
        tracemalloc.start()
        try:
            func([text])
            peaks.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    return (peaks[1] - peaks[0]) / len(base_text)


def assert_gradients(loss_fn, weights, gradients):
    """Check each gradient's largest-magnitude entry against a finite difference of the loss."""
    for name, gradient in gradients.items():
        max_index = abs(gradient).argmax()
        losses = []
        for step in (1e-6, -1e-6):
            perturbed = weights[name].copy()
            perturbed.flat[max_index] += step
            losses.append(loss_fn(weights | {name: perturbed}))
        assert (
            abs((losses[0] - losses[1]) / 2e-6 / gradient.flat[max_index] - 1) < 1e-4
        ), name
    assert set(gradients) == set(weights)
