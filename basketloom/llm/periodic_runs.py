"""Detect and collapse periodic runs: spans of text in which a word sequence repeats consecutively.

Each document is exploded into overlapping tiles for each octave of periods. Tiles that may contain
part of a run are rebalanced across the cluster and processed independently, so a very large
document does not end up in a single task. The resulting fragments are shuffled by document and
period, then merged into complete runs. Words are compared exactly, and there is no limit on period
length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.llm import batches
from basketloom.llm.cuts import remove_word_spans, total_length
from basketloom.llm.frames import ROW_KEY, row_key, unpack
from basketloom.llm.run_tiles import RunRule
from basketloom.llm.screening import join_findings

RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"

_TILE_SCHEMA = "doc_id long, text_key long, octave long, boundary long, codes binary"
_FRAGMENT_SCHEMA = "doc_id long, text_key long, period long, start long, end long"


def find_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return one row per run in ``text``: ``doc_id``, ``text_key``, ``start``, ``length``, ``period``.

    ``start`` (zero-based), ``length`` and ``period`` are measured in words. A run is a span whose
    smallest period is ``period``, that meets the minimum length set by ``rule``, and that cannot be
    extended in either direction. Runs may overlap or be nested. ``text_key`` is the hash of the
    text, and distinguishes rows with null or duplicate ids.

    Null, empty and short texts have no runs, and long texts are not truncated. Runs from duplicate
    rows are deduplicated. Other columns are ignored, and empty input produces empty output.
    """
    tiles_df = _build_tiles(docs.select(*row_key(), F.col("text").alias("text")), rule)
    runs_df = _merge_fragments(
        _find_run_fragments(tiles_df.hint("rebalance"), rule).distinct()
    )
    min_length = F.greatest(F.lit(rule.min_words), rule.min_repeats * F.col("period"))
    return runs_df.filter(F.col("length") >= min_length)


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Remove the words after the first period of each run detected by ``find_runs``.

    Returns every input row, including duplicates, with these columns added or replaced:

    - ``text``: the remaining words, each with its original trailing whitespace. Texts without
      runs, including nulls, are unchanged.
    - ``runs``: the runs in the original text, sorted by start and then period.
    - ``n_removed``: the number of words removed.
    """
    sorted_runs = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    doc_runs_df = find_runs(docs, rule).groupBy(*ROW_KEY).agg(sorted_runs.alias("runs"))
    removal_spans = F.transform(
        "runs", lambda run: F.array(run.start + run.period, run.start + run.length)
    )
    collapsed_df = join_findings(docs, doc_runs_df).withColumn(
        "cut", remove_word_spans(F.col("row.text"), F.flatten(removal_spans))
    )
    runs = F.transform(
        "runs", lambda run: F.struct(run.start, run.length, run.period)
    ).cast(RUNS_TYPE)
    return unpack(
        collapsed_df,
        text=F.coalesce("cut.text", "row.text"),
        runs=F.coalesce(runs, F.array().cast(RUNS_TYPE)),
        n_removed=total_length(F.col("cut.spans")),
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repetitions, or null if there are no runs.

    Length-to-period ratios are compared exactly, with ties going to the first run.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def _build_tiles(texts_df: DataFrame, rule: RunRule) -> DataFrame:
    """Explode texts into one row per tile.

    ``codes`` holds one integer per word. Identical words within a tile share the same code.
    """

    def explode_tiles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_text_batches(record_batches):
            words = batches.split_words(batch["text"])
            for tiles in rule.tiles(words):
                codes = words.codes[
                    batches.concat_ranges(tiles.starts, tiles.lengths)
                ].astype(np.int32)
                byte_offsets = (
                    batches.lengths_to_offsets(tiles.lengths) * codes.itemsize
                )
                columns = {name: batch[name].take(tiles.rows) for name in ROW_KEY} | {
                    "octave": np.full(len(tiles.rows), tiles.octave),
                    "boundary": tiles.boundaries,
                    "codes": batches.from_bytes(codes, byte_offsets, pa.binary()),
                }
                yield pa.record_batch(columns)

    return texts_df.mapInArrow(explode_tiles, _TILE_SCHEMA)


def _find_run_fragments(tiles_df: DataFrame, rule: RunRule) -> DataFrame:
    def extract_fragments(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            tiles = zip(
                *(batch[name].to_pylist() for name in ("codes", "octave", "boundary"))
            )
            fragments = [
                (row_index, *fragment)
                for row_index, (codes, *tile_coords) in enumerate(tiles)
                for fragment in rule.fragments(
                    np.frombuffer(codes, np.int32).tolist(), *tile_coords
                )
            ]
            row_indices, *fragment_columns = (
                np.array(fragments, np.int64).reshape(-1, 4).T
            )
            key_columns = {name: batch[name].take(row_indices) for name in ROW_KEY}
            yield pa.record_batch(
                key_columns | dict(zip(("period", "start", "end"), fragment_columns))
            )

    return tiles_df.mapInArrow(extract_fragments, _FRAGMENT_SCHEMA)


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping fragments with the same document and period into runs.

    One period is added to each run's length to cover its final repetition.
    """
    window = Window.partitionBy(*ROW_KEY, "period").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_run_start = F.when(F.col("start") <= prev_max_end, None).otherwise(
        F.col("start")
    )
    return (
        fragments_df.withColumn("opens", new_run_start)
        .withColumn("start", F.max("opens").over(window))
        .groupBy(*ROW_KEY, "period", "start")
        .agg((F.max("end") + F.col("period") - F.col("start")).alias("length"))
        .select(*ROW_KEY, "start", "length", "period")
    )
