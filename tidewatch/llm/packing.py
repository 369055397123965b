"""Pack token streams into sequences of a fixed length: concatenate and cut.

The documents' tokens are laid end to end and cut every ``length`` ids, so only
the last sequence has room left. Global offsets come from two passes of prefix
sums: the first counts tokens inside each partition and stores them with the
ids, the second adds the totals of the partitions before. A document that
crosses a cut continues in the next sequence; each piece records where it lies.

Edge cases: a NULL or empty text is its end id alone; repeated rows are packed
separately; an empty table gives no rows.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tidewatch.llm.common import documents as read_documents
from tidewatch.llm.common import stored

SEQUENCE_LENGTH = 2048
END_ID = 1
#: Words whose ids a worker remembers, and how many of them stay when there are more or a task ends.
REMEMBERED_WORDS, KEPT_WORDS = 300_000, 100_000
#: Documents whose ids are held together.
ROWS_AT_ONCE = 1000
#: How the vocabulary splits lower-case text: contractions, letters, single digits, other signs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: A full stop or comma that ends a word is always a piece of its own.
SENTENCE_SIGN = re.compile(r"(?<=[a-z])([.,])(?=[ \n]|$)")


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """Ids of each lower-case word as little-endian 32-bit integers, learned as words are met.

    For vocabularies that lower-case, drop white space and split by ``PIECES``.
    Most words recur, so few reach the tokenizer. Texts that quote one of the
    vocabulary's added tokens, which are found before anything is split, go
    through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.added = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.tokenizer = Tokenizer(self.whole.model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def forget(self) -> None:
        """Keep the words that were met first: frequent ones come early, most later ones never again."""
        first = list(islice(self.items(), KEPT_WORDS))
        self.clear()
        self.update(first)

    def learn(self, words: set[str]) -> None:
        if len(self) > REMEMBERED_WORDS:
            self.forget()
        new, pieces, ends = [w for w in words if w not in self], [], []
        for word in new:
            pieces += (word,) if word.isalpha() else PIECES.findall(word)
            ends.append(len(pieces))
        if new:
            encoded = self.tokenizer.encode(pieces, is_pretokenized=True)
            ids = np.array(encoded.ids, "<u4").tobytes()
            cuts = (np.searchsorted(np.array(encoded.word_ids, float), ends) * 4).tolist()
            self.update(zip(new, map(ids.__getitem__, map(slice, [0, *cuts], cuts))))

    def encode(self, texts: list[str | None], end_id: int = END_ID) -> list[bytes]:
        """The ids of each text and the end id."""
        end, out = end_id.to_bytes(4, "little"), []
        for i in range(0, len(texts), 50):
            part = [t or "" for t in texts[i : i + 50]]
            quoting = {j: self._encode_whole(t) for j, t in enumerate(part) if any(a in t for a in self.added)}
            split = [[] if j in quoting else SENTENCE_SIGN.sub(r" \1", _lower(t)).replace("\n", " ").split(" ") for j, t in enumerate(part)]
            self.learn(set().union(*split))
            out += [quoting.get(j, b"") + b"".join(map(self.__getitem__, words)) + end for j, words in enumerate(split)]
        return out

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _lower(text: str) -> str:
    """Lower case letter by letter, as the vocabulary has it: a final sigma is like any other."""
    text = text if text.isascii() else unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The learned words of a vocabulary, one set per Python worker."""
    return WordIds(path)


def tokenize(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per document: doc_id, ids, partition, and the tokens before it in that partition."""
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, len(b), ROWS_AT_ONCE)):
            ids = word_ids(path).encode(batch["text"].to_pylist())
            sizes = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(np.full(len(ids), part)), pa.array(starts), pa.array(sizes)],
                ["doc_id", "ids", "part", "before", "tokens"],
            )
        word_ids(path).forget()

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, ids binary, part long, before long, tokens long")


def pack(documents: DataFrame, length: int = SEQUENCE_LENGTH, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: doc_id, start in its document, length, ids, doc_tokens, sequence_id and offset there."""
    tokens = stored(tokenize(documents, tokenizer), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))
    at = F.col("part_start") + F.col("before")  # of the document, in the whole stream
    first, last = F.floor(at / length), F.floor((at + F.col("tokens") - 1) / length)
    begin = F.greatest(F.col("sequence_id") * length, F.col("at"))
    end = F.least((F.col("sequence_id") + 1) * length, F.col("at") + F.col("tokens"))
    return (
        tokens.join(F.broadcast(starts), "part")  # one row per partition of the input
        .select("doc_id", "ids", "tokens", at.alias("at"), F.explode(F.sequence(first, last)).alias("sequence_id"))
        .withColumns({"start": begin - F.col("at"), "length": end - begin, "offset": begin - F.col("sequence_id") * length})
        .select(
            "doc_id",
            "start",
            "length",
            F.expr("substring(ids, cast(start * 4 + 1 AS int), cast(length * 4 AS int))").alias("ids"),
            F.col("tokens").alias("doc_tokens"),
            "sequence_id",
            "offset",
        )
    )


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every document lies in the packed sequences, with a checksum of each piece's ids."""
    pieces = pack(read_documents(spark, root))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
