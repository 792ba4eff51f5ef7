"""Token ids as flat binary files, for training jobs that map them into memory.

A folder of token files holds, for each part, ``NAME.ids`` (unsigned integers,
little endian, 16 or 32 bits by the size of the vocabulary), ``NAME.offsets``
(64-bit: where each document starts in the part, and the part's length) and
``NAME.documents`` (64-bit document ids; the smallest integer stands for null).
Parts follow each other in ascending order of document ids.  ``write_tokens``
returns one row per part with its base, the number of ids in all parts before.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logwarden.llm.texts import documents, in_chunks, tokenizer_file
from logwarden.session import run_folder

NULL_ID = -(2**63)


#: How byte-level vocabularies split a text before merging.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Scripts whose letters every version of the Unicode tables agrees on.
_SETTLED = re.compile("[\x20-\x7e\xa1-\u024f]*")


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte: itself if visible, else the next free one from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


class ByteEncoder:
    """Ids of texts under a byte-level vocabulary, as bytes; encodes each distinct word once.

    Texts are cut at single spaces and line breaks between other characters,
    which no pre-token of these vocabularies crosses.  A text with any other
    white space goes to the library whole.
    """

    def __init__(self, tokenizer: bytes, remember: int = 400_000):
        self.library = Tokenizer.from_buffer(tokenizer)
        self.model = self.library.model
        self.kind = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        self.added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.space = chr(self.letters[32])
        self.ids = [i.to_bytes(self.kind.itemsize, "little") for i in range(self.library.get_vocab_size())]
        self.remember = remember
        self.words: dict[str, bytes | None] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def pre_token(self, text: str) -> bytes:
        if not text.isascii() or text[0] == "\n":
            text = text.encode().decode("latin-1").translate(self.letters)
        elif text[0] == " ":
            text = self.space + text[1:]
        return b"".join([self.ids[t.id] for t in self.model.tokenize(text)])

    def word(self, word: str) -> bytes | None:
        """Ids of a word and the space or line break before it; None if other white space touches it."""
        if word.isalpha() and (word.isascii() or _SETTLED.fullmatch(word)):
            return self.pre_token(" " + word)
        if word[-1:] in (".", ",") and (head := word[:-1]).isalpha():
            if head not in self.words:
                self.words[head] = self.word(head)
            return self.words[head] + self.ids[self.model.token_to_id(word[-1])]
        body = word[1:] if word[:1] == "\n" else word
        if not body or body != body.strip():
            return None
        text = word if word[0] == "\n" else " " + word
        if not _SETTLED.fullmatch(body) or any(t in body for t in self.added):
            return self.whole(text)
        return b"".join(map(self.pre_token, _SPLIT.findall(text)))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        cut = [t.replace("\n", " \n").split(" ") for t in texts]
        if len(self.words) > self.remember:
            self.words.clear()
        for word in set(chain.from_iterable(p[1:] for p in cut)):
            if word not in self.words:
                self.words[word] = self.word(word)
        for text, parts in zip(texts, cut, strict=True):
            rest = list(map(self.words.__getitem__, parts[1:]))
            if None in rest or parts[0] != parts[0].strip():
                yield self.whole(text)
            else:
                yield self.whole(parts[0]) + b"".join(rest)


def write_tokens(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int) -> DataFrame:
    """Write the ids of all texts, ``end_id`` after each, and return the parts with their bases.

    Null texts count as empty.  Rows that share an id follow each other in an
    order that depends on their texts alone.  Each attempt of a task writes
    files of its own, and the returned rows name those of the attempt that
    succeeded, so a lost executor leaves no half-written part in the index.
    """
    ordered = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = ByteEncoder(tokenizer), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        end = np.array([end_id], encoder.kind).tobytes()
        n_docs = n_ids = 0
        with (
            store.open_output_stream(f"{root}/{name}.ids") as ids,
            store.open_output_stream(f"{root}/{name}.offsets") as offsets,
            store.open_output_stream(f"{root}/{name}.documents") as names,
        ):
            for batch in batches:
                names.write(np.array([NULL_ID if pd.isna(i) else i for i in batch["doc_id"]], "<i8").tobytes())
                for texts in in_chunks(batch["text"]):
                    coded = [c + end for c in encoder.encode_all(texts)]
                    sizes = np.array([len(c) for c in coded]) // encoder.kind.itemsize
                    offsets.write((n_ids + np.cumsum(sizes) - sizes).astype("<u8").tobytes())
                    ids.write(b"".join(coded))
                    n_ids += int(sizes.sum())
                    n_docs += len(texts)
            offsets.write(np.array([n_ids], "<u8").tobytes())
        yield pd.DataFrame({"part": [part], "name": [name], "n_documents": [n_docs], "n_tokens": [n_ids], "width": [encoder.kind.itemsize]})

    kind = "part int, name string, n_documents long, n_tokens long, width int"
    parts = sorted(ordered.mapInPandas(write, kind).collect())  # one short row per task
    bases = np.cumsum([0] + [p.n_tokens for p in parts]).tolist()
    rows = [(folder, *p, base) for p, base in zip(parts, bases, strict=False) if p.n_documents]
    return docs.sparkSession.createDataFrame(rows, f"folder string, {kind}, base long")


def read_tokens(parts: DataFrame) -> DataFrame:
    """Per document, from the files: its id, start among all ids, number of ids and their CRC-32.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p for batch in batches for p in batch.itertuples()):
            store, root = fs.FileSystem.from_uri(part.folder)
            local = isinstance(store, fs.LocalFileSystem)

            def view(suffix: str, store=store, local=local, path=f"{root}/{part.name}"):
                return pa.memory_map(path + suffix) if local else store.open_input_file(path + suffix)

            with view(".ids") as ids, view(".offsets") as offsets, view(".documents") as names:
                for first in range(0, part.n_documents, 10_000):
                    n = min(10_000, part.n_documents - first)
                    at = np.frombuffer(offsets.read_at(8 * (n + 1), 8 * first), "<u8").astype("int64")
                    doc_ids = pd.Series(np.frombuffer(names.read_at(8 * n, 8 * first), "<i8"), dtype="Int64")
                    sums = [
                        zlib.crc32(
                            np.frombuffer(ids.read_at((b - a) * part.width, a * part.width), f"<u{part.width}")
                            .astype("<u4")
                            .tobytes()
                        )
                        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)
                    ]
                    yield pd.DataFrame(
                        {"doc_id": doc_ids.mask(doc_ids == NULL_ID), "start": at[:-1] + part.base, "n_tokens": np.diff(at), "ids_crc32": sums}
                    )

    slices = max(1, parts.count())
    return parts.repartition(slices).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digests(
    spark: SparkSession, base: str, tokenizer_name: str = "byte_bpe_50k.json", end_id: int = 2
) -> DataFrame:
    """Write the documents table as token files and list what the files hold per document."""
    folder = run_folder(spark, "token_files")
    return read_tokens(write_tokens(documents(spark, base), folder, tokenizer_file(tokenizer_name), end_id))
