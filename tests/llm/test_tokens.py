from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.brute import ids_crc
from voltaic.llm.packing import pack_documents
from voltaic.llm.token_files import decode_ranks, encode_ranks, read_token_files, token_digest, write_token_files
from voltaic.llm.tokens import TextEncoder
from voltaic.session import work_dir


@pytest.fixture(scope="module")
def encoded(tokenizer_file, texts, odd_texts):
    """Ids of both text sets by the tokenizers library itself, with end id 0."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [{i: tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in s.items()}
            for s in (texts, odd_texts)]


def test_encoder_gives_the_tokenizers_ids(tokenizer_file, texts, odd_texts, encoded):
    for remembered in (500_000, 0):
        encode = TextEncoder(tokenizer_file, remembered).encode
        for source, want in zip((texts, odd_texts), encoded):
            for i, text in source.items():
                assert np.frombuffer(encode(text), "<u4").tolist() == want[i][:-1], text[:50]


def test_words_with_any_latin_letter_get_the_tokenizers_ids(tokenizer_file):
    tokenizer, encode = Tokenizer.from_file(tokenizer_file), TextEncoder(tokenizer_file).encode
    for letter in map(chr, range(0xA1, 0x250)):
        text = f"a x{letter}b {letter} {letter}'s"
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_with_signs_and_a_next_line_get_the_tokenizers_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    text = " ".join(f"{a}{b}" for a in ("word", "Écrit", "x", "7", "it's") for b in (".", ",$$$", "'", "'ll", ".\nNext!", "\nb", "!\n\nc", "-d"))
    encode = TextEncoder(tokenizer_file).encode
    for _ in range(3):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_that_do_not_recur_leave_the_memory_to_others(tokenizer_file):
    """Made-up words: a thousand that occur once, then one that recurs."""
    encoder = TextEncoder(tokenizer_file, 100)
    for i in range(1_000):
        encoder.encode("a " + "".join(chr(97 + int(d)) for d in str(i)))
    for _ in range(2):
        encoder.encode("a recurring")
    calls, function = [], encoder._after_space.__self__.function
    encoder._after_space.__self__.function = lambda piece: calls.append(piece) or function(piece)
    encoder.encode("a recurring")
    assert not calls


def test_rank_coding_round_trip():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1, 7], "<u4")
    for n in range(len(ranks) + 1):
        assert decode_ranks(*encode_ranks(ranks[:n]), n).tolist() == ranks[:n].tolist()
    assert len(encode_ranks(ranks[:2])[1]) == 2


@pytest.mark.parametrize("which", [0, 1])
def test_token_files(spark, tokenizer_file, documents, odd_docs, encoded, which):
    path = work_dir(spark, "token-files")
    write_token_files((documents, odd_docs)[which], path, tokenizer_file, documents_per_file=60)
    start = 0
    got = {r.doc_id: r for r in token_digest(spark, path).collect()}
    assert len(got) == len(encoded[which])
    for i, ids in sorted(encoded[which].items()):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), ids_crc(ids))
        start += len(ids)
    files = [[r.doc_id for r in part] for part in
             read_token_files(spark, path).select("doc_id").rdd.glom().collect() if part]
    assert all(f == sorted(f) for f in files)


def test_token_files_without_ids_or_documents(spark, tokenizer_file, odd_docs, no_docs):
    path = work_dir(spark, "token-files")
    write_token_files(odd_docs.selectExpr("cast(null as long) doc_id", "text"), path, tokenizer_file)
    assert token_digest(spark, path).count() == odd_docs.count()
    path = work_dir(spark, "token-files")
    write_token_files(no_docs, path, tokenizer_file)
    assert token_digest(spark, path).count() == 0


@pytest.mark.parametrize("which", [0, 1])
def test_packing(tokenizer_file, documents, odd_docs, encoded, which):
    pieces = pack_documents((documents, odd_docs)[which], tokenizer_file).collect()
    by_doc, by_sequence, groups = defaultdict(list), defaultdict(list), defaultdict(lambda: defaultdict(set))
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        groups[p.step_group][p.window].add(p.sequence_id)
    assert by_doc.keys() == encoded[which].keys()
    for i, parts in by_doc.items():
        at, ids = 0, encoded[which][i]
        for p in sorted(parts, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) and p.length > 0
            assert p.ids_crc32 == ids_crc(ids[at:at + p.length])
            at += p.length
        assert at == len(ids)
    used, padded = 0, 0
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= parts[0].window <= 1024
        used, padded = used + at, padded + (parts[0].window if at & (at - 1) else at)
    assert padded - used < 1024 * 8
    for windows in groups.values():
        assert len(windows) == 1 and all(len(s) * w <= 65_536 for w, s in windows.items())


def test_packing_nothing(tokenizer_file, no_docs):
    assert pack_documents(no_docs, tokenizer_file).count() == 0
