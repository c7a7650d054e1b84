import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerguard.llm import byte_bpe, id_coder, packing, token_files
from ledgerguard.llm.word_tokens import WORD_TOKENIZER, _Numbers, tokenizer_file


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def docs(request, spark, odd_docs):
    if request.param == "odd":
        return odd_docs
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


def test_pieces_cover_every_document_once(docs, word_ids):
    got = packing.pack(docs, tokenizer_file(WORD_TOKENIZER), sequence_tokens=256).collect()
    whole, filled = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, f"<u{r.id_bytes}").astype("<u4")
        assert len(ids) == r.length and zlib.crc32(ids.tobytes()) == r.ids_crc32
        filled[r.sequence_id].append((r.offset, r.length, r.padded_length))
        whole[r.doc_id, r.doc_tokens].append((r.start, ids.tolist()))
    want = defaultdict(list)
    for r in docs.collect():
        want[r.doc_id, len(word_ids(r.text))].append(word_ids(r.text))
    assert whole.keys() == want.keys()
    for key, pieces in whole.items():
        assert sorted(x for _, p in pieces for x in p) == sorted(x for t in want[key] for x in t)
        if len(want[key]) == 1:
            assert [x for _, p in sorted(pieces) for x in p] == want[key][0]
    assert sorted(filled) == list(range(len(filled)))
    for sequence, pieces in filled.items():
        at = 0
        for offset, length, _ in sorted(pieces):
            assert offset == at
            at += length
        assert at == 256 or sequence == len(filled) - 1
        assert {p for _, _, p in pieces} == {at if at & (at - 1) == 0 else 256}


def test_token_files_round_trip(docs, word_ids, tmp_path):
    path = str(tmp_path / "files")
    token_files.write_token_files(docs, path, tokenizer_file(WORD_TOKENIZER))
    got = sorted(token_files.read_token_files(docs.sparkSession, path).collect(), key=lambda r: r.start)
    at = 0
    for r in got:
        assert r.start == at
        at += r.n_tokens
    ids = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    order = [-1 if i is None else i for i, _ in ids]
    assert order == sorted(order)
    assert sorted(ids, key=repr) == sorted(((r.doc_id, word_ids(r.text)) for r in docs.collect()), key=repr)


def test_empty_table_has_no_tokens(no_docs, tmp_path):
    assert packing.pack(no_docs, tokenizer_file(WORD_TOKENIZER)).count() == 0
    token_files.write_token_files(no_docs, str(tmp_path / "none"), tokenizer_file(WORD_TOKENIZER))
    assert token_files.read_token_files(no_docs.sparkSession, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 1000])
@pytest.mark.parametrize("distinct", [1, 7, 1 << 17])
def test_coded_ids_come_back(n, distinct):
    ids = np.random.default_rng(n).integers(0, distinct, n).astype(np.uint32)
    header, blocks = id_coder.encode(ids, block=64)
    assert np.array_equal(id_coder.decode(header, blocks), ids)
    assert len(blocks) == -(-n // 64)


def test_damaged_block_is_noticed():
    header, blocks = id_coder.encode(np.arange(500, dtype=np.uint32) % 9, block=100)
    blocks[2] = bytes([blocks[2][0] ^ 1]) + blocks[2][1:]
    with pytest.raises(ValueError, match="block 2"):
        id_coder.decode(header, blocks)


def test_repetitive_ids_shrink():
    header, blocks = id_coder.encode(np.tile(np.arange(50, dtype=np.uint32), 400))
    assert len(header) + sum(map(len, blocks)) < 2000


def test_contexts_save_more_than_counts_alone():
    rng = np.random.default_rng(5)
    follower = rng.integers(0, 400, (400, 3))
    ids = np.zeros(60_000, np.uint32)
    for i in range(1, len(ids)):
        ids[i] = follower[ids[i - 1], rng.integers(0, 3)]
    header, blocks = id_coder.encode(ids)
    counts = np.unique(ids, return_counts=True)[1]
    by_counts = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert len(header) + sum(map(len, blocks)) < 0.5 * by_counts
    assert np.array_equal(id_coder.decode(header, blocks), ids)


def test_word_numbers_survive_growth():
    hashes = np.random.default_rng(1).permutation(5000).astype(np.uint64)
    numbers = _Numbers(cells=8)
    for part in np.split(hashes[:4000], 8):
        assert (numbers.find(part) == -1).all()
        numbers.add(part)
    assert np.array_equal(numbers.find(hashes[:4000]), np.arange(4000))
    assert (numbers.find(hashes[4000:]) == -1).all()


def test_byte_bpe_equals_tiktoken_and_decodes(docs):
    path = tokenizer_file(byte_bpe.BYTE_RANKS)
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    want = [(r.doc_id, plain.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect()]
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in got), key=repr) == sorted(want, key=repr)


def test_lower_ranked_neighbours_merge_first():
    ranks = {bytes([c]): 100 + c for c in b"abcd"} | {b"cd": 9, b"bcd": 5, b"ab": 7, b"abc": 8, b"da": 6}
    plain = tiktoken.Encoding("own", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    words = ["abcd", "cdcdcd", "dabcdabcd", "bcdbcdab", "aabbccdd", "a"]
    merges = byte_bpe.merge_table(ranks)
    assert byte_bpe.replay_merges([w.encode() for w in words], ranks, merges) == [plain.encode_ordinary(w) for w in words]


def test_no_documents_no_ids(no_docs):
    assert byte_bpe.encode_texts(no_docs, tokenizer_file(byte_bpe.BYTE_RANKS)).where(F.size("ids") > 0).count() == 0
