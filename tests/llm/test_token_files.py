import io
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbheat.llm.packed_ids import (
    IDS_PER_BLOCK,
    DOCUMENT_DTYPE,
    TokenFile,
    required_bits,
    pack_bits,
    unpack_bits,
    write_token_file,
)
from kerbheat.llm.queries import TOKENIZER_FILE, packed_tokens
from kerbheat.llm.token_files import read_token_files, write_token_files
from kerbheat.llm.tokenization import TextEncoder
from tests.llm.corpus import (
    make_edge_case_documents,
    read_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

# Synthetic fragments whose combinations cover every kind of pre-tokenizer split boundary.
FRAGMENTS = [
    *"ab Z1.,!'\n\t\r\x1c\x85\xa0\u2003\u3000é€😀<\0",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    " <|endoftext|>",
]
TEXTS = st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_to_bytes(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_uses_exact_width_and_round_trips(bits):
    for count in (0, 1, 8, 77):
        ids = (
            np.random.default_rng(bits).integers(0, 1 << bits, count).astype(np.uint32)
        )
        packed_int = sum(int(value) << i * bits for i, value in enumerate(ids))
        assert pack_bits(ids, bits) == packed_int.to_bytes(
            -(-count * bits // 8), "little"
        )
        assert unpack_bits(pack_bits(ids, bits), bits, count).tolist() == ids.tolist()


def test_required_bits_is_minimum_width_for_vocabulary():
    assert [
        required_bits(max_id) for max_id in (0, 1, 2, 31_999, 50_256, 65_535, 65_536)
    ] == [1, 1, 2, 15, 16, 16, 17]
    with pytest.raises(ValueError, match="don't fit"):
        pack_bits(np.array([4]), 2)


def test_random_access_reads_only_required_blocks():
    ids = np.random.default_rng(0).integers(0, 1 << 17, 5 * IDS_PER_BLOCK + 3)
    stream = io.BytesIO()
    write_token_file(
        stream,
        np.array([(7, False, 10), (9, False, len(ids))], DOCUMENT_DTYPE),
        ids,
        17,
    )
    stream = io.BytesIO(content := stream.getvalue())
    token_file = TokenFile(stream)
    index_end = stream.tell()
    for start, end in (
        (0, 0),
        (0, len(ids)),
        (len(ids) - 1, len(ids)),
        (len(ids), len(ids)),
        (IDS_PER_BLOCK + 9, 9000),
    ):
        assert token_file.ids(start, end).tolist() == ids[start:end].tolist()
    assert stream.tell() == index_end + 3 * IDS_PER_BLOCK * 17 // 8
    assert (
        token_file.document(0).tolist() + token_file.document(1).tolist()
        == ids.tolist()
    )
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(io.BytesIO(content[:-1])).document(1)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_piecewise_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_token_files_contain_all_documents_in_doc_id_order(
    spark, small_dir, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    offset = 0
    for doc_id, text, *_ in sorted(read_rows(small_dir)):
        token_bytes = encode_to_bytes(tokenizer, text)
        expected.append(
            (doc_id, offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        )
        offset += len(token_bytes) // 4
    assert_same_rows(packed_tokens(spark, small_dir), expected)


def test_edge_case_rows_round_trip_and_orphan_files_are_ignored(
    spark, tmp_path, tokenizer_file
):
    docs = make_edge_case_documents()
    output_dir = tmp_path / "token files [1]"
    manifest_df = write_token_files(
        with_conflicting_columns(table(spark, docs)),
        str(output_dir),
        tokenizer_file,
        file_ids=500,
    )
    assert sorted(
        name for (name,) in collect_rows(manifest_df.select("file"))
    ) == sorted(f.name for f in output_dir.glob("*.ids"))
    (output_dir / "part-000000-00000-lost.ids").write_bytes(
        b"made-up remains of a lost task"
    )

    rows = sorted(
        collect_rows(read_token_files(spark, str(output_dir))), key=lambda row: row[1]
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert_same_rows(
        [(row[0], row[3]) for row in rows],
        [(row[0], encode_to_bytes(tokenizer, row[1])) for row in docs],
    )
    assert [row[0] for row in rows] == [None] * 3 + sorted(
        row[0] for row in docs if row[0] is not None
    )
    assert [row[1] for row in rows] == [0, *np.cumsum([row[2] for row in rows[:-1]])]
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, docs), str(output_dir), tokenizer_file)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert packed_tokens(spark, write_corpus(tmp_path)).isEmpty()
