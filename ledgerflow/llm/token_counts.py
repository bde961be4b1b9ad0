"""Token counts of whole texts, as a tokenizer file's own library gives them.

For a BPE tokenizer that splits texts into words before merging, it is worked out
once which vocabulary strings encode alone as one token. Words of a text that are
such strings count as one token each, without any merging; only the other words
go through the library's merges, and each of them once per worker while its memo
has room.

Defined cases: a null text counts as empty, with 0 bytes and 0 tokens. Texts that
hold special tokens, or characters whose class or case depends on the version of
Unicode, are encoded by the library as a whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from ledgerflow.llm.common import text_slices
from ledgerflow.sources.tables import read_table

#: Words whose merged token counts a task remembers.
MEMO_WORDS = 400_000

#: Outside of these characters, libraries may split, compose or lower-case differently.
UNCOMMON = regex.compile(r"[^\t\n\r\x20-\x7e\xa1-˿]")


def split_pattern(config: dict) -> str:
    """The pattern that cuts texts into words, if the tokenizer works on lower-cased
    words without white space, as this operator expects."""
    steps = [n["type"] for n in (config.get("normalizer") or {}).get("normalizers", [])]
    parts = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [p["type"] for p in parts] != ["Split", "ByteLevel"] or not (
            parts[0]["behavior"] == "Removed" and parts[0]["invert"] and not parts[1]["use_regex"]):
        raise ValueError("the tokenizer doesn't split texts into lower-cased words")
    return parts[0]["pattern"]["Regex"]


def word_tokenizer(source: str) -> Tokenizer:
    """The same merges for single words that are already split and lower-cased."""
    words = Tokenizer.from_str(source)
    words.normalizer = normalizers.Sequence([])
    words.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return words


def whole_tokens(source: str) -> set[str]:
    """The words that the library encodes alone as exactly one token. Bounded by
    the vocabulary."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    suffix = json.loads(source)["model"].get("end_of_word_suffix") or ""
    tokenizer = word_tokenizer(source)
    strings = []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        token = token.removesuffix(suffix)
        if all(c in byte_of for c in token):
            strings.append(bytes(byte_of[c] for c in token).decode("utf-8", "replace"))
    return {s for s, e in zip(strings, tokenizer.encode_batch(strings, add_special_tokens=False)) if len(e) == 1}


class TokenCounter:
    """Counts the tokens of texts for one task."""

    def __init__(self, source: str, whole: set[str]):
        config = json.loads(source)
        self.split = regex.compile(split_pattern(config)).findall
        self.special = [t["content"] for t in config.get("added_tokens", [])]
        self.library = Tokenizer.from_str(source)
        self.merges = word_tokenizer(source)
        self.whole = whole
        self.known = dict.fromkeys(whole, 1)

    def count(self, texts: list[str]) -> list[int]:
        parts = [None if UNCOMMON.search(t) or any(s in t for s in self.special) else self.split(t.lower()) for t in texts]
        if len(self.known) > len(self.whole) + MEMO_WORDS:
            self.known = dict.fromkeys(self.whole, 1)
        new = list({w for p in parts if p for w in p}.difference(self.known))
        self.known.update(zip(new, map(len, self.merges.encode_batch_fast(new, add_special_tokens=False))))
        size = self.known.__getitem__
        return [len(self.library.encode(t, add_special_tokens=False)) if p is None else sum(map(size, p))
                for t, p in zip(texts, parts)]


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, with ``n_bytes`` (UTF-8) and
    ``n_tokens`` of its text, without any added special tokens."""
    with open(tokenizer_file, encoding="utf-8") as f:
        source = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((source, whole_tokens(source)))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    schema = T.StructType([*rows.schema["kept"].dataType.fields, T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = TokenCounter(*shared.value)
        for part in text_slices(batches, "text"):
            column = part.column("text")
            sizes = pa.compute.binary_length(column).cast(pa.int64())
            tokens = pa.array(counter.count(column.to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*part.column("kept").flatten(), sizes, tokens], names=schema.names)

    return rows.mapInArrow(counted, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds ``limit``
    tokens. The file defaults to the word tokenizer in $TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
