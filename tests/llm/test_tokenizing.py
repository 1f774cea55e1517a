"""Test token counts, SentencePiece ids and the token store against the reference tokenizer libraries."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lapsewatch.llm import queries, words
from lapsewatch.llm.perfect_hash import find_pilots, compute_bucket_ids, compute_slots
from lapsewatch.llm.pieces import SentencePieceCodec, decode_pieces, encode_pieces
from lapsewatch.llm.token_counts import TokenCounter, count_tokens
from lapsewatch.llm.token_files import TokenFiles, key_digests
from lapsewatch.llm.token_store import (
    locate_documents,
    read_documents,
    read_catalog,
    write_token_store,
)
from lapsewatch.llm.vocabularies import read_vocabulary, tokenizer_path
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    make_edge_case_texts,
    read_table_rows,
    collect_sorted,
)

EDGE_CASE_ROWS = [
    *enumerate(make_edge_case_texts()),
    (None, "no id"),
    (5000, "twice"),
    (5000, "twice"),
]


@pytest.fixture(scope="module")
def piece_model():
    return tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def byte_vocabulary():
    return tokenizer_path(queries.BYTE_VOCABULARY)


def load_reference_encoder(path: str):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [queries.SENTENCEPIECE_MODEL, queries.BYTE_VOCABULARY])
def test_token_counts_match_reference_on_edge_cases(spark, name):
    encode = load_reference_encoder(tokenizer_path(name))
    expected = [
        (i, len((text or "").encode()), n := len(encode(text)), n > 9)
        for i, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted(
        count_tokens(make_corpus(spark, EDGE_CASE_ROWS), tokenizer_path(name), limit=9)
    ) == sort_rows(expected)


def test_rejects_vocabulary_that_cannot_be_counted_exactly(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        count_tokens(make_corpus(spark, []), tokenizer_path("word_bpe_49k.json"))


def test_round_trip_matches_reference_with_check_disabled(spark, piece_model):
    processor = SentencePieceProcessor(model_file=piece_model)
    expected = [
        (i, ids := processor.encode(text or ""), processor.decode(ids))
        for i, text in EDGE_CASE_ROWS
    ]
    encoded = encode_pieces(
        make_corpus(spark, EDGE_CASE_ROWS), piece_model, round_trip=True, check=False
    )
    assert collect_sorted(encoded) == sort_rows(expected)


def test_decoding_arbitrary_ids_matches_reference(spark, piece_model):
    processor = SentencePieceProcessor(model_file=piece_model)
    rng = random.Random(2)
    control_byte_and_space_ids = [
        0,
        1,
        2,
        35,
        100,
        131,
        132,
        153,
        155,
        162,
        172,
        198,
        229,
        243,
        259,
        264,
        28705,
        28708,
    ]
    id_lists = [
        rng.choices(control_byte_and_space_ids, k=rng.randint(0, 6))
        for _ in range(2000)
    ] + [None, [264, None]]
    encoded = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<long>"
    )
    expected = [
        (doc_id, processor.decode([i for i in ids or [] if i is not None]))
        for doc_id, ids in enumerate(id_lists)
    ]
    assert collect_sorted(decode_pieces(encoded, piece_model)) == sort_rows(expected)


@pytest.mark.parametrize(
    "flags", [b"\x18\x00\x20\x00", b"\x18\x01\x20\x01", b"\x18\x00\x20\x01"]
)
def test_respects_whitespace_normalization_flags(piece_model, flags):
    """Patch the model's two normalizer flags: adding a leading space and collapsing extra whitespace."""
    model_bytes = read_vocabulary(piece_model).replace(
        b"identity\x12\x00\x18\x01\x20\x00", b"identity\x12\x00" + flags
    )
    batch = pa.record_batch(
        {
            "doc_id": range(len(EDGE_CASE_ROWS)),
            "text": [text or "" for _, text in EDGE_CASE_ROWS],
        }
    )
    codec = SentencePieceCodec(model_bytes)
    ids, offsets = codec.encode(batch["text"])
    codec.check(batch, ids, offsets, codec.decode(ids, offsets))
    assert model_bytes != read_vocabulary(piece_model)
    assert (
        TokenCounter(model_bytes, byte_level=False).count(batch["text"]).tolist()
        == np.diff(offsets).tolist()
    )


def test_codec_rejects_mismatched_and_out_of_range_ids(piece_model):
    codec = SentencePieceCodec(read_vocabulary(piece_model))
    batch = pa.record_batch({"doc_id": [7], "text": ["a b"]})
    ids, offsets = codec.encode(batch["text"])
    with pytest.raises(ValueError, match="document 7"):
        codec.check(batch, ids + 1, offsets, None)
    with pytest.raises(ValueError, match="must lie between"):
        codec.decode(ids + 40_000, offsets)


def test_cache_returns_correct_results_after_eviction(monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 0)
    cache = words.PretokenCache(lambda texts: map(len, texts))
    assert [cache(pa.array(batch)) for batch in ([b"a", b"bb"], [b"bb", b"ccc"])] == [
        [1, 2],
        [2, 3],
    ]


def test_empty_input_returns_no_rows(spark, piece_model, byte_vocabulary, tmp_path):
    empty_corpus = make_corpus(spark, [])
    path = str(tmp_path)
    assert collect_sorted(count_tokens(empty_corpus, piece_model)) == []
    assert (
        collect_sorted(
            decode_pieces(encode_pieces(empty_corpus, piece_model), piece_model)
        )
        == []
    )
    write_token_store(empty_corpus, path, byte_vocabulary, end_id=2)
    assert (
        collect_sorted(
            read_documents(locate_documents(make_corpus(spark, [(1, "")]), path), path)
        )
        == []
    )


@pytest.mark.parametrize("n_keys", [1, 2, 3, 17, 50_000])
def test_hash_is_perfect_and_minimal(n_keys):
    digests = key_digests(range(-5, n_keys - 5))
    slots = compute_slots(
        digests, find_pilots(digests)[compute_bucket_ids(digests, n_keys)], n_keys
    )
    assert sorted(slots) == list(range(n_keys))


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.BYTE_VOCABULARY, 2), ("word_bpe_49k.json", 70_000)]
)
def test_token_store_writes_ids_in_order_and_supports_key_lookup(
    at_scale, tmp_path, name, end_id
):
    path = str(tmp_path)
    encode = load_reference_encoder(tokenizer_path(name))
    write_token_store(
        make_corpus(at_scale, EDGE_CASE_ROWS),
        path,
        tokenizer_path(name),
        end_id,
        2000,
        keys_per_index_part=50,
    )

    stream, expected = [], {}
    for doc_id, text in sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0])
    ):
        ids = [*encode(text), end_id]
        expected.setdefault(doc_id, (doc_id, len(stream), len(ids), ids))
        stream += ids
    store = TokenFiles(path)
    shards = sorted(Path(path, "shards").iterdir())
    assert len(shards) > 3
    assert (
        np.concatenate(
            [np.fromfile(shard, store.settings["id_type"]) for shard in shards]
        ).tolist()
        == stream
    )
    assert read_catalog(at_scale, path).count() == len(EDGE_CASE_ROWS)

    del expected[None]
    keys = make_corpus(
        at_scale,
        [*EDGE_CASE_ROWS, *[(missing_id, "") for missing_id in range(-200, 0)]],
    )
    assert collect_sorted(
        read_documents(locate_documents(keys, path), path)
    ) == sort_rows(expected.values())
    assert store.get(17).tolist() == expected[17][3]
    assert store.get(4999) is None


def test_incomplete_token_store_cannot_be_overwritten_or_read(
    spark, tmp_path, byte_vocabulary
):
    (tmp_path / "shards").mkdir()
    with pytest.raises(FileExistsError):
        write_token_store(
            make_corpus(spark, []), str(tmp_path), byte_vocabulary, end_id=2
        )
    with pytest.raises(FileNotFoundError):
        read_catalog(spark, str(tmp_path))


def test_queries_match_reference_tokenizers(
    spark, data_dir, piece_model, byte_vocabulary
):
    docs = sorted(read_table_rows(data_dir, "documents", "doc_id", "text"))
    processor = SentencePieceProcessor(model_file=piece_model)
    encode = load_reference_encoder(byte_vocabulary)
    pieces = [
        (doc_id, text or "", processor.encode(text or "")) for doc_id, text in docs
    ]
    counts = [
        (i, len(text.encode()), len(ids), len(ids) > 4096) for i, text, ids in pieces
    ]
    digests = [
        (i, len(ids), sha256(",".join(map(str, ids))), sha256(processor.decode(ids)))
        for i, _, ids in pieces
    ]
    assert collect_sorted(queries.token_counts(spark, data_dir)) == sort_rows(counts)
    assert collect_sorted(queries.piece_round_trip(spark, data_dir)) == sort_rows(
        digests
    )

    start, checksums = 0, []
    for doc_id, text in docs:
        ids = np.array([*encode(text), 2], "<u4")
        checksums.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted(queries.token_store_checksums(spark, data_dir)) == sort_rows(
        checksums
    )
