"""Token ids equal those of the whole text, and decode to its bytes."""

from __future__ import annotations

import random

from marginlens.llm import byte_pairs


def test_ids_are_those_of_the_whole_text(documents, nothing):
    ranks = byte_pairs.read_ranks(byte_pairs.default_rank_file())
    encoder = byte_pairs.encoding(ranks)
    rows = byte_pairs.decode(byte_pairs.encode(documents, ranks), ranks).collect()
    key = lambda x: (x[0] is None, x[0], x[1])
    wanted = [(r["doc_id"], encoder.encode_ordinary(r["text"] or ""), (r["text"] or "").encode()) for r in documents.collect()]
    assert sorted(((r["doc_id"], r["token_ids"], bytes(r["decoded"])) for r in rows), key=key) == sorted(wanted, key=key)
    assert byte_pairs.encode(nothing, ranks).count() == 0


def test_pieces_do_not_change_the_ids():
    encoder = byte_pairs.encoding(byte_pairs.read_ranks(byte_pairs.default_rank_file()))
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choices(["a", "b's", " ", "  ", "\n", "\t", "7", "é", "　", "!", "'ll"], k=80))
        pieces = list(byte_pairs.safe_pieces(text, rng.randint(1, 20)))
        assert "".join(pieces) == text
        assert [i for piece in pieces for i in encoder.encode_ordinary(piece)] == encoder.encode_ordinary(text)
