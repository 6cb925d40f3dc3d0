"""Quality rules whose cutoffs follow each language and source, taken from mergeable quantile sketches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.words import SPACE, covered_words, distinct_per_document, find_words, range_hashes, repeated_in_document, BYTE_CODES, slices, sums_between, windows, word_hashes
from airshed.session import cut_lineage

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: Rates per document, and the least spread that a group's ordinary documents are taken to have.
RATES = {"symbols_per_word": 0.05, "dup_line_share": 0.1, "repeat_word_share": 0.1, "word_length": 0.5}


def count_signals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by counts: words, code points in words, symbols ``#*$%&|<>``, lines with a word, such lines
    that equal an earlier one, and words inside 3-word windows that the text holds twice or more. No text: all 0."""
    others = [c for c in docs.columns if c != text_col]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                words, data = find_words(texts), texts.data
                ends = np.unique(np.concatenate([np.flatnonzero(data == 0x0A), texts.offsets[1:]]))
                starts = np.concatenate([texts.offsets[:1], ends[:-1]])
                starts = starts + (data[np.minimum(starts, len(data) - 1)] == 0x0A) * ~np.isin(starts, texts.offsets) if len(data) else starts
                filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
                starts, ends = starts[filled], ends[filled]
                lines = np.searchsorted(starts, texts.offsets)
                distinct = distinct_per_document(range_hashes(BYTE_CODES[data], starts, ends), lines)[1]
                trios = windows(word_hashes(texts, words, lower=False), words.bounds, 3)
                repeats = covered_words(len(words.starts), trios.starts[repeated_in_document(trios.hashes, trios.bounds)], 3)
                counts = [np.diff(words.bounds), sums_between(~SPACE[data] & (data & 0xC0 != 0x80), texts.offsets), sums_between(SYMBOL[data], texts.offsets),
                          np.diff(lines), np.diff(lines) - np.diff(distinct), sums_between(repeats, words.bounds)]
                kept = [c.slice(texts.first, texts.last - texts.first) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c.astype(np.int64)) for c in counts)], [*others, *COUNTS])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text_col)
    return docs.select(text_col, *others).mapInArrow(counted, ", ".join([schema] * bool(others) + [f"{c} long" for c in COUNTS]))


def adaptive_fences(signals: DataFrame, groups: list[str], reach: float = 3.0, least_docs: int = 100, accuracy: int = 200) -> DataFrame:
    """Bounds for every rate in every group: the quartiles, less or plus ``reach`` times their distance.

    Each group has one quantile sketch per rate. A group of fewer than ``least_docs`` documents has too few to judge
    by: its bounds come from the merged sketches of all groups with the same first column (its language).
    """
    sketches = signals.groupBy(groups).agg(F.count("*").alias("docs"), *(F.kll_sketch_agg_double(r, accuracy).alias(r) for r in RATES))
    broad = sketches.groupBy(groups[0]).agg(*(F.kll_merge_agg_double(r).alias(f"broad_{r}") for r in RATES))
    broad = broad.withColumnRenamed(groups[0], "broad_key")
    both = sketches.join(broad, F.col(groups[0]).eqNullSafe(F.col("broad_key")))
    bounds = []
    for rate, least in RATES.items():
        sketch = F.when(F.col("docs") >= least_docs, F.col(rate)).otherwise(F.col(f"broad_{rate}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = reach * F.greatest(high - low, F.lit(least))
        bounds += [(low - spread).alias(f"least_{rate}"), (high + spread).alias(f"most_{rate}")]
    return both.select(*(F.col(g).alias(f"fence_{g}") for g in groups), *bounds)


def filter_quality(docs: DataFrame, groups: tuple[str, ...] = ("lang", "source"), least_words: int = 50, most_repeated: int = 50,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every document by its counts, against fixed rules first and then against its own group's bounds.

    ``base_failed``: under ``least_words`` words, or over ``most_repeated`` per cent of them in repeated windows.
    The bounds come from documents that pass these. ``kept``: passes them and lies within all bounds of its language
    and source. Returns ``doc_id``, the group columns, the counts, ``base_failed`` and ``kept``, one row per input
    row. Null languages and sources form groups of their own; null and empty texts fail.
    """
    renamed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *(F.col(g).cast("string").alias(f"group_{i}") for i, g in enumerate(groups)))
    words = F.greatest("n_words", F.lit(1))
    signals = cut_lineage(count_signals(renamed)).withColumns({
        "base_failed": (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")),
        "symbols_per_word": F.col("n_symbols") / words, "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_word_share": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words,
    })
    keys = [f"group_{i}" for i in range(len(groups))]
    fences = adaptive_fences(signals.where(~F.col("base_failed")), keys)
    same = [F.col(k).eqNullSafe(F.col(f"fence_{k}")) for k in keys]
    within = [F.col(r).between(F.col(f"least_{r}"), F.col(f"most_{r}")) for r in RATES]
    kept = ~F.col("base_failed")
    for rule in within:
        kept &= F.coalesce(rule, F.lit(False))
    return signals.join(fences, same, "left").select("doc_id", *(F.col(k).alias(g) for k, g in zip(keys, groups)), *COUNTS, "base_failed", kept.alias("kept"))
