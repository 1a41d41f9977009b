"""Encode a corpus to token ids using a lexicon of its frequent words, and decode ids to text."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, length, make_valid_utf8, struct

from rulepress.llm.batches import rebatch_by_size
from rulepress.llm.bpe import ENCODING_BATCH_BYTES, BytePairModel, merge_by_mask
from rulepress.llm.lexicon import Lexicon, compile_lexicon
from rulepress.storage.hadoop import write_file
from rulepress.storage.scratch import new_application_path, stage

LEXICON_WORDS = 50_000
MAX_LEXICON_WORD_BYTES = 64

_ROWS_PER_BATCH = 256


def build_lexicon(
    docs: DataFrame,
    model: BytePairModel,
    n_words: int = LEXICON_WORDS,
    path: str | None = None,
) -> str:
    """Write a lexicon file of the most frequent words in ``text`` and return its path.

    The lexicon's size is bounded by ``n_words`` and affects only speed, never the token ids.
    """

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, ENCODING_BATCH_BYTES):
            yield pa.record_batch([*model.count_words(batch["text"])], ["word", "n"])

    word_counts = stage(
        docs.select(valid_text())
        .mapInArrow(count_words, "word binary, n long")
        .filter(length("word") <= MAX_LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    # Derive a minimum count from the frequency histogram so that only candidate words are sorted.
    histogram = word_counts.groupBy("n").count().orderBy(desc("n")).take(n_words)
    cumulative = zip(histogram, accumulate(row["count"] for row in histogram))
    min_count = next(
        (row.n for row, running_total in cumulative if running_total >= n_words), 0
    )
    top_words = (
        word_counts.filter(col("n") >= min_count)
        .orderBy(desc("n"), "word")
        .limit(n_words)
    )
    words = top_words.toArrow()["word"].combine_chunks()
    entries = dict(zip(words.to_pylist(), model.merge(words).to_pylist()))
    path = path or new_application_path(docs.sparkSession, "lexicon")
    write_file(docs.sparkSession, path, compile_lexicon(entries))
    return path


def encode(
    docs: DataFrame,
    model: BytePairModel,
    lexicon_path: str | None = None,
    passthrough_cols: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Return ``passthrough_cols`` and the token ``ids`` of each ``text``, without a shuffle.

    Words are looked up in the lexicon, which by default is built from ``docs``, and misses fall
    back to exact BPE merging. Null or empty text produces no ids, invalid UTF-8 is read as U+FFFD,
    and the text of a special token encodes to that token. Rows are independent, so document ids
    may be null or duplicated. Nothing is truncated, other columns are dropped, and an empty input
    produces an empty result.

    ``round_trip`` adds the ``decoded`` text in the same pass, which avoids the extra Python worker
    that :func:`decode` needs.
    """
    lexicon_path = lexicon_path or build_lexicon(docs, model)
    docs.sparkSession.sparkContext.addFile(lexicon_path)
    file_name = posixpath.basename(lexicon_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(SparkFiles.get(file_name))

        def encode_words(words: pa.Array) -> pa.ListArray:
            is_known, ids = lexicon.look_up(words)
            return merge_by_mask(is_known, ids, model.merge(words.filter(~is_known)))

        for batch in rebatch_by_size(batches, ENCODING_BATCH_BYTES):
            ids = model.encode(batch["text"], encode_words)
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                output = pa.record_batch({"row": batch["row"], "ids": ids}).slice(
                    start, _ROWS_PER_BATCH
                )
                if round_trip:
                    output = output.append_column(
                        "decoded", model.decode(output["ids"])
                    )
                yield output

    rows = docs.select(struct(*passthrough_cols).alias("row"), valid_text())
    schema = f"{rows.select('row').schema.toDDL()}, ids array<int>"
    encoded = rows.mapInArrow(
        encode_batches, f"{schema}, decoded string" if round_trip else schema
    )
    return encoded.select("row.*", *encoded.columns[1:])


def decode(ids: Column | str, model: BytePairModel) -> Column:
    """Decode a column of token ids to text, keeping special tokens. Null decodes to ``""``."""

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        starts = range(0, max(len(id_lists), 1), _ROWS_PER_BATCH)
        return pa.concat_arrays(
            model.decode(id_lists.slice(start, starts.step)) for start in starts
        )

    return decode_batch(ids)


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced, as the tokenizer requires."""
    return make_valid_utf8("text").alias("text")
