"""Pieces and their places against the tokenizer library's own; all texts are made up."""

import hashlib
import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from clicklens.llm import subwords

SIGNS = ["a", "A", "é", " ", "  ", "\t", "\n", "\x00", "　", "ﬁ", "①", "Å", "한", "한", "👍🏽", "ﷺ", "ｱﾞ", "漢", "́", "½", "\xad", "​",
         "▁", "<s>", "word ", "K", "@mark"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def changed(path, rule=None, symbols=False, bytes_known=True, **flags):
    """The model with another character map, added symbols or other switches."""
    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    if rule:
        other = sentencepiece_model_pb2.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        model.normalizer_spec.precompiled_charsmap = other.normalizer_spec.precompiled_charsmap
    for name, value in flags.items():
        setattr(model.normalizer_spec, name, value)
    if symbols:
        model.pieces.add(piece="①@mark", type=model.pieces[0].USER_DEFINED)
        model.pieces.add(piece="한@mark", type=model.pieces[0].USER_DEFINED)
    if not bytes_known:
        model.trainer_spec.byte_fallback = False
        for piece in model.pieces:
            if piece.type == piece.BYTE:
                piece.type = piece.UNUSED
    return model.SerializeToString()


@pytest.mark.parametrize("options", [
    {}, {"rule": "nmt_nfkc"}, {"rule": "nmt_nfkc_cf", "remove_extra_whitespaces": True}, {"remove_extra_whitespaces": True},
    {"rule": "nfkc", "add_dummy_prefix": False, "escape_whitespaces": False}, {"rule": "nmt_nfkc", "symbols": True}, {"bytes_known": False}])
def test_pieces_and_places_equal_the_library(model_path, options):
    draw, model = random.Random(3), changed(model_path, **options)
    texts = ["", " ", "   ", " a ", "a▁ ", "x" * 5000] + ["".join(draw.choices(SIGNS, k=draw.randrange(1, 40))) for _ in range(800)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text, (ids, begins, ends) in zip(texts, subwords.Encoder(model)(texts), strict=True):
        source = text.encode()
        got = [(i, source[a:b].decode()) for i, a, b in zip(ids.tolist(), begins, ends)]
        assert got == [(p.id, p.surface) for p in library.encode(text, out_type="proto").pieces]


def test_rows_without_text_and_clashing_columns(spark, model_path):
    rows = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "Grüße  an\nalle ", None), (3, "long words " * 20000, "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = subwords.encode_pieces(df, model_path)
    assert encoded.columns == ["doc_id", "text", "ids", "begins", "ends"]
    got = subwords.decode_pieces(encoded, model_path).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in got) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert all(r.begins[0] == 0 and r.ends[-1] == len((r.text or "").encode()) for r in got)
    assert subwords.decode_pieces(encoded.limit(0), model_path).count() == 0
    assert [r.ids for r in subwords.encode_pieces(df.where("text = ''"), model_path, end_id=False).collect()] == [[], []]
    nothing = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r.decoded for r in subwords.decode_pieces(nothing, model_path).collect()] == ["", ""]


def test_query_equals_the_library(spark, data_root, model_path):
    library, sha = sentencepiece.SentencePieceProcessor(model_file=model_path), lambda t: hashlib.sha256(t.encode()).hexdigest()
    for folder in ("sf0.001", "odd"):
        expected = []
        for row in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect():
            ids = library.encode(row.text or "", add_eos=True)
            expected.append((row.doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids))))
        got = subwords.encoded_documents(spark, f"{data_root}/{folder}").collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
