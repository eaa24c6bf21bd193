"""BPE encoding through a table of distinct words, and decoding through the vocabulary.

Documents are packed into blocks of a few megabytes.  A block lists its distinct
words and stores every text as places in that list.  The words are dealt out by
hash, so each distinct word of the whole collection meets in one task and is
encoded there once; the ids return to the blocks and are joined back by place.

Words are runs without ASCII white space.  That is exact for tokenizers whose
pre-tokenizer drops white space, as those with word-end marks do: no token or
merge ever reaches across it.  ``check_tokenizer`` rejects others.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .storage import text_bytes
from .worker_memory import release, tidy

BLOCK_BYTES = 8 << 20
ENCODE_AT_ONCE = 20_000
DECODE_AT_ONCE = 256


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer without truncation and padding, from the text of its JSON file."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def check_tokenizer(definition: str) -> None:
    """Raise unless white space only separates words for this tokenizer."""
    tokenizer = load_tokenizer(definition)

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    for space in (" ", "\n", "\t", "\r", "\x0b", "\x0c", " \n\t "):
        if ids(f"{space}ab{space}cd.{space}") != ids("ab") + ids("cd."):
            raise ValueError("this tokenizer encodes white space; words cannot be encoded one by one")


def _pack(values: np.ndarray) -> bytes:
    """Small unsigned numbers, plane by plane: high bytes are mostly equal and compress well."""
    planes = np.ascontiguousarray(values.astype("<u4")).view(np.uint8).reshape(-1, 4).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").reshape(-1)


def _blocks(batches, block_bytes: int):
    """(type of the ids, ids, texts) of runs of documents that together hold about ``block_bytes``."""
    ids, texts, size, id_type = [], [], 0, None
    for batch in batches:
        id_type = batch.schema.field(0).type
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids.append(key)
            texts.append(text)
            size += len(text) + 64
            if size >= block_bytes:
                yield id_type, ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield id_type, ids, texts


class _Block:
    """The distinct words of some documents, part by part, and the texts as places in that list."""

    def __init__(self, ids: list, texts: list[bytes], parts: int):
        runs = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = runs.flatten()
        real = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves empty strings
        numbered = words.filter(real).dictionary_encode()
        seen = numbered.dictionary.cast(pa.binary()).to_pylist()
        self.dealt: list[list[bytes]] = [[] for _ in range(parts)]
        owner = np.fromiter((crc32(word) % parts for word in seen), np.int64, len(seen))
        for word, part in zip(seen, owner.tolist()):
            self.dealt[part].append(word)
        moved = np.empty(len(seen), np.int64)
        moved[np.argsort(owner, kind="stable")] = np.arange(len(seen))
        self.sizes = np.bincount(pc.list_parent_indices(runs).filter(real).to_numpy(), minlength=len(texts))
        self.places = moved[numbered.indices.to_numpy()]
        # Names what is in the block, so that parts of unlike blocks never meet.
        mark = hashlib.blake2b(repr(ids).encode(), digest_size=16)
        mark.update(b" ".join(seen))
        self.name = mark.digest()


def _word_lists(parts: int, block_bytes: int):
    """Rows (part, block, words): a block's distinct words, dealt to parts by hash."""
    def run(batches):
        for _, ids, texts in _blocks(batches, block_bytes):
            block = _Block(ids, texts, parts)
            filled = [i for i, words in enumerate(block.dealt) if words]
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int32()), pa.array([block.name] * len(filled), pa.binary()),
                 pa.array([b" ".join(block.dealt[i]) for i in filled], pa.binary())],
                names=["part", "block", "words"])

    return run


def _texts_by_place(parts: int, block_bytes: int):
    """One row (block, ids, sizes, places) per block."""
    def run(batches):
        for id_type, ids, texts in _blocks(batches, block_bytes):
            block = _Block(ids, texts, parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block.name], pa.binary()), pa.array([ids], pa.list_(id_type)),
                 pa.array([_pack(block.sizes)], pa.binary()), pa.array([_pack(block.places)], pa.binary())],
                names=["block", "ids", "sizes", "places"])

    return run


def _encoded(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """The packed ids of each word; one call encodes all of them, each for itself."""
    coded = tokenizer.encode([word.decode() for word in words], is_pretokenized=True, add_special_tokens=False)
    ends = 4 * np.cumsum(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words)))
    packed = np.array(coded.ids, "<u4").tobytes()
    return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def _encode_words(definition: str):
    """Encode each distinct word of a part once and answer every block that lists it."""
    def run(batches):
        tokenizer = load_tokenizer(definition)
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for part, block, packed in zip(*(batch.column(i).to_pylist() for i in range(3))):
                words = packed.split(b" ")
                new = [word for word in words if word not in known]
                for at in range(0, len(new), ENCODE_AT_ONCE):
                    some = new[at:at + ENCODE_AT_ONCE]
                    known.update(zip(some, _encoded(tokenizer, some)))
                ids = [known[word] for word in words]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([block], pa.binary()),
                     pa.array([_pack(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)], pa.binary()),
                     pa.array([_pack(np.frombuffer(b"".join(ids), "<u4"))], pa.binary())],
                    names=["part", "block", "counts", "tokens"])

    return run


def _join_by_place(texts: pa.Table, words: pa.Table) -> pa.Table:
    """Token ids of every document of one block, from the ids of the block's words."""
    if not texts.num_rows:
        raise RuntimeError("the documents were read in another order; store them before encoding")
    by_part = dict(zip(words["part"].to_pylist(), zip(words["counts"].to_pylist(), words["tokens"].to_pylist())))
    answers = [by_part[part] for part in sorted(by_part)]
    counts = np.concatenate([_unpack(c) for c, _ in answers] or [np.empty(0, np.uint32)]).astype(np.int64)
    tokens = np.concatenate([_unpack(t) for _, t in answers] or [np.empty(0, np.uint32)])
    begins = np.cumsum(counts) - counts
    keys, coded = [], []
    for ids, sizes, places in zip(*(texts[name].to_pylist() for name in ("ids", "sizes", "places"))):
        at, places = 0, _unpack(places)
        if len(places) and places.max() >= len(counts):
            raise RuntimeError("the documents were read in another order; store them before encoding")
        for size in _unpack(sizes).tolist():
            own = places[at:at + size]
            many = counts[own]
            shift = begins[own] - (np.cumsum(many) - many)
            coded.append(tokens[np.repeat(shift, many) + np.arange(many.sum())].astype("<u4").tobytes())
            at += size
        keys += ids
    joined = pa.table([pa.array(keys, texts.schema.field("ids").type.value_type), pa.array(coded, pa.binary())],
                      names=["id", "tokens"])
    del by_part, answers, counts, tokens, begins, coded
    release()
    return joined


def encode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
           parts: int | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(id, tokens) for every row: ids of the whole text as packed little-endian unsigned 32-bit integers.

    ``definition`` is the text of a tokenizer's JSON file.  Null texts count as
    empty and have no tokens; repeated rows and null ids stay as they are.
    ``docs`` should be a stored table, since its blocks are read twice; a changed
    order is noticed and fails.  Distinct words are dealt to ``parts`` tasks,
    by default the session's number of shuffle partitions.
    """
    check_tokenizer(definition)
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    words = (rows.mapInArrow(tidy(_word_lists(parts, block_bytes)), "part int, block binary, words binary")
             .repartition(parts, "part")
             .mapInArrow(tidy(_encode_words(definition)), "part int, block binary, counts binary, tokens binary"))
    texts = rows.mapInArrow(tidy(_texts_by_place(parts, block_bytes)),
                            f"block binary, ids array<{id_type}>, sizes binary, places binary")
    return (texts.groupBy("block").cogroup(words.groupBy("block"))
            .applyInArrow(_join_by_place, f"id {id_type}, tokens binary")
            .withColumnRenamed("id", id_col))


def decoder(definition: str) -> Callable[[bytes], str]:
    """A function from packed ids to text: joins each id to its piece and puts the pieces together.

    Special tokens are kept.  Without a decoder in the tokenizer, pieces are
    joined by spaces.  The table of pieces is as large as the vocabulary.
    """
    tokenizer = load_tokenizer(definition)
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = np.full(max(vocabulary.values()) + 1, "", object)
    pieces[list(vocabulary.values())] = list(vocabulary)
    join = tokenizer.decoder.decode if tokenizer.decoder else " ".join
    if (json.loads(definition).get("decoder") or {}).get("type") == "BPEDecoder":
        # Word-end marks turn each piece into its text alone; only the last piece of a text differs.
        last = np.array([join([piece]) for piece in pieces.tolist()], object)
        inner = np.array([join([piece, "."])[:-1] for piece in pieces.tolist()], object)

        def text(tokens: bytes) -> str:
            ids = np.frombuffer(tokens, "<u4")
            return "".join(inner[ids[:-1]].tolist()) + last[ids[-1]] if len(ids) else ""

        return text
    return lambda tokens: join(pieces[np.frombuffer(tokens, "<u4")].tolist())


def decode(encoded: DataFrame, definition: str, tokens_col: str = "tokens") -> DataFrame:
    """Add ``decoded``, the text of each row's packed ids; null ids decode to an empty text."""
    where = encoded.columns.index(tokens_col)

    def run(batches):
        text_of = decoder(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, DECODE_AT_ONCE):
                part = batch.slice(at, DECODE_AT_ONCE)
                texts = [text_of(tokens or b"") for tokens in part.column(where).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(tidy(run), f"{schema}, decoded string")


def digests(encoded: DataFrame, definition: str, id_col: str = "doc_id") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of every encoded row, without moving the decoded texts."""
    id_type = encoded.schema[id_col].dataType.simpleString()

    def run(batches):
        text_of = decoder(definition)
        for batch in batches:
            rows = []
            for tokens in batch.column(1):
                ids = tokens.as_py() or b""
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(text_of(ids).encode()).hexdigest()))
            sizes, ids_digests, text_digests = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())], names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (encoded.select(F.col(id_col).alias("id"), "tokens")
            .mapInArrow(tidy(run), f"id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("id", id_col))
