"""BPE encoding and decoding, with a transducer lexicon that caches the corpus's frequent words.

Spark counts all words after lowercasing them and splitting off trailing punctuation, as the
tokenizer would. Frequent words are encoded once and compiled with their token ids into a lexicon,
which each executor fetches once and memory-maps. Other words fall back to exact BPE merging, so the
lexicon affects only performance, never the token ids. Encoding requires no shuffle.

Null or blank text produces no ids and decodes to an empty string. Rows are encoded independently,
so ``doc_id`` may be null and duplicate rows are preserved. The literal text of a special token is
encoded as that token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from seqsieve.llm import ragged
from seqsieve.llm.bpe_merges import Vocabulary
from seqsieve.llm.lexicon import Lexicon, compile_lexicon
from seqsieve.llm.texts import map_texts
from seqsieve.llm.token_ids import IdLayout
from seqsieve.llm.words import most_frequent, split_words, word_counts
from seqsieve.runtime import checkpoint_columnar, scratch_scope, ship_file

LEXICON_WORDS = 250_000
IDS_PER_BATCH = 2**20


@dataclass(frozen=True)
class BpeCodec:
    """A tokenizer and its lexicon, both distributed to the executors of one Spark application."""

    vocabulary: Broadcast[Vocabulary]
    lexicon_file: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        tokenizer_path: str | Path,
        lexicon_words: int = LEXICON_WORDS,
    ) -> BpeCodec:
        """Build a lexicon of up to ``lexicon_words`` words seen more than once in ``docs``."""
        spark = docs.sparkSession
        vocabulary = Vocabulary(Path(tokenizer_path).read_text(encoding="utf-8"))
        with scratch_scope():
            counts = word_counts(docs, fold=vocabulary.fold)
            repeated_words = checkpoint_columnar(counts.filter(col("count") > 1))
            words = most_frequent(repeated_words, lexicon_words)["word"]
        lexicon = compile_lexicon(words, vocabulary.encode_words(words))
        return cls(
            spark.sparkContext.broadcast(vocabulary),
            ship_file(spark, "lexicon", lexicon),
        )

    def encode(
        self, docs: DataFrame, layout: IdLayout = IdLayout.LIST, decoded: bool = False
    ) -> DataFrame:
        """Return ``doc_id, n_tokens, token_ids`` and, optionally, the ``decoded`` text."""

        def encode_texts(texts: pa.StringArray) -> pa.StructArray:
            ids = self._encode(texts)
            extras = {"decoded": self.vocabulary.value.spell(ids)} if decoded else {}
            n_tokens = ids.value_lengths().cast(pa.int64())
            return ragged.to_structs(
                n_tokens=n_tokens, token_ids=layout.column(ids), **extras
            )

        fields = ["n_tokens bigint", f"token_ids {layout.value}"] + [
            "decoded string"
        ] * decoded
        encoded = map_texts(docs, encode_texts, ", ".join(fields))
        return docs.select("doc_id", encoded.alias("encoded")).select(
            "doc_id", "encoded.*"
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode a column of id lists to space-separated tokens, including special tokens."""

        def decode_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                sizes = id_lists.value_lengths().fill_null(0).to_numpy()
                for chunk in ragged.chunk_slices(sizes, IDS_PER_BATCH):
                    yield self.vocabulary.value.spell(id_lists[chunk])

        return arrow_udf(decode_lists, "string")(token_ids)

    def _encode(self, texts: pa.StringArray) -> pa.ListArray:
        return _encode_deduplicated(self._encode_words, *split_words(texts))

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        return _encode_deduplicated(
            self._encode_folded, *self.vocabulary.value.fold(words)
        )

    def _encode_folded(self, words: pa.StringArray) -> pa.ListArray:
        in_lexicon, lexicon_ids = Lexicon(SparkFiles.get(self.lexicon_file)).lookup(
            words
        )
        fallback_ids = self.vocabulary.value.encode_words(words.filter(~in_lexicon))
        return ragged.interleave(in_lexicon, lexicon_ids, fallback_ids)


def _encode_deduplicated(
    encode: Callable[[pa.StringArray], pa.ListArray],
    parts: pa.StringArray,
    counts: np.ndarray,
) -> pa.ListArray:
    """Encode each distinct part once, then concatenate the ids in groups of ``counts`` parts."""
    dict_array = parts.dictionary_encode()
    return ragged.join_lists(
        encode(dict_array.dictionary).take(dict_array.indices), counts
    )
