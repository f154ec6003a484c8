"""Token counts of whole documents without moving a word between tasks.

Each task counts its own documents. The lengths of frequent pre-tokens (words
with the space before them, numbers, runs of punctuation or white space) come
from a compact table that is broadcast once; others are encoded on first sight
and cached by the worker that met them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.accumulators import AccumulatorParam
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.vocabulary import TokenCounter, shared_table, vocabulary_file

TOKEN_LIMIT = 512
#: The broadcast table: at most so many pre-tokens of at most so many characters.
FREQUENT_WORDS = 50_000
FREQUENT_CHARS = 32
#: A task reports a pre-token if it makes up at least this share of all that the task saw.
FREQUENT_SHARE = 1 / 20_000
#: Pre-tokens that a task, or the sum over tasks, counts at a time.
COUNTED_WORDS = 1 << 18


def _thinned(counts: Counter[str]) -> Counter[str]:
    """Beyond twice ``COUNTED_WORDS`` the rarest give way, all others losing as much as the largest of them."""
    if len(counts) <= 2 * COUNTED_WORDS:
        return counts
    lost = sorted(counts.values())[-COUNTED_WORDS]
    return Counter({word: n - lost for word, n in counts.items() if n > lost})


class _Summaries(AccumulatorParam):
    """Adds up what tasks report, in a table of bounded size."""

    def zero(self, value: Counter[str]) -> Counter[str]:
        return Counter()

    def addInPlace(self, value1: Counter[str], value2: Counter[str]) -> Counter[str]:
        value1.update(value2)
        return _thinned(value1)


def frequent_words(docs: DataFrame, vocabulary: tuple[str, str], words: int = FREQUENT_WORDS) -> tuple[str, ...]:
    """The most frequent pre-tokens of all documents.

    Each task reports a short summary with its result, so nothing is shuffled.
    They only save time: counts are exact without them, or if a repeated task
    reports twice.
    """
    context = SparkSession.getActiveSession().sparkContext
    files, reported = context.broadcast(vocabulary), context.accumulator(Counter(), _Summaries())

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts, total = shared_table(TokenCounter, *files.value).split, Counter(), 0
        for batch in batches:
            for text in batch.column(0).drop_null():
                found = split(text.as_py())
                total += len(found)
                counts.update(found)
                counts = _thinned(counts)
            yield batch.slice(0, 0)
        least = max(2, total * FREQUENT_SHARE)
        reported.add(Counter({word: n for word, n in counts.items() if n >= least and len(word) <= FREQUENT_CHARS}))

    docs.select("text").mapInArrow(summarize, "text string").write.format("noop").mode("overwrite").save()
    return tuple(sorted(reported.value, key=lambda word: (-reported.value[word], word))[:words])


def token_counts(docs: DataFrame, vocabulary: str = "byte_bpe_50k", folder: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens``, and whether they are more than ``limit``.

    ``vocabulary`` names a byte-level tokenizer in ``folder``, there as .json and
    as .tiktoken ranks. A null text
    counts as empty, repeated rows are counted one by one, an empty table gives
    an empty one, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    files = tuple(vocabulary_file(vocabulary + end, folder) for end in (".json", ".tiktoken"))
    lengths = TokenCounter(*files).lengths
    frequent = tuple((word, lengths[word]) for word in frequent_words(docs, files))
    table = SparkSession.getActiveSession().sparkContext.broadcast((*files, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_table(TokenCounter, *table.value)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            tokens = pa.array([counter.count(text.as_py()) for text in texts], pa.int64())
            columns = [batch.column(0), pc.binary_length(texts).cast(pa.int64()), tokens, pc.greater(tokens, limit)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
