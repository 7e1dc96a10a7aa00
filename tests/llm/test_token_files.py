import os
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagtally.llm.kernels import pfor
from tagtally.llm.kernels.batches import lengths_to_offsets
from tagtally.llm.kernels.token_shards import ShardReader
from tagtally.llm.queries import TOKENIZER_FILE, token_report
from tagtally.llm.token_files import (
    load_encoder,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, read_rows, table
from tests.support import assert_rows

BYTE_LEVEL_FILE = "byte_bpe_50k.json"


def expected_token_ids(tokenizer_file: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 2**32 - 1), st.integers(1, 130)), min_size=1))
def test_pfor_round_trips_arbitrary_ids(runs):
    ids = np.repeat(*np.uint32(runs).T)
    data, sizes = pfor.encode(ids)
    assert (
        pfor.decode(data, lengths_to_offsets(sizes)[:-1])[: len(ids)].tolist()
        == ids.tolist()
    )


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    ids = np.uint32(1_000_000 + np.arange(128) % 8)
    ids[77] = 2**32 - 1
    data, _ = pfor.encode(ids)
    assert len(data) == 6 + 3 * 16 + 5
    assert pfor.decode(data, np.array([0])).tolist() == ids.tolist()


@pytest.mark.parametrize(
    "file, by_word", [(TOKENIZER_FILE, True), (BYTE_LEVEL_FILE, False)]
)
def test_token_files_round_trip_ids_in_order(spark, tmp_path, file, by_word):
    rows = [
        (200 - 3 * n, generate_text(n % 40, 50)) for n in range(100)
    ] + EDGE_CASE_ROWS
    rows += [(301, generate_text(0, 20_000))]
    rows += [(302, " It's\u00a0ΟΔΟΣ \u0301e\u0301 <|endoftext|>x\x1c\0 12 ")]
    path = str(tmp_path / "a folder")
    write_token_files(
        table(spark, rows), path, load_encoder(file, by_word), 1, shard_ids=1000
    )
    # Simulate a partial file left behind by a lost executor.
    (tmp_path / "a folder" / "000000-0000-lost.ids").write_bytes(b"half a file")

    actual_rows = sorted(
        read_token_files(spark, path).collect(), key=lambda row: row.start
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual_rows]
    doc_ids = [doc_id for doc_id, _ in rows]
    assert [row.doc_id for row in actual_rows] == sorted(
        doc_ids, key=lambda n: (n is None, n)
    )
    assert [row.start for row in actual_rows] == [0, *accumulate(map(len, ids[:-1]))]
    expected = zip(doc_ids, expected_token_ids(file, [text for _, text in rows]))
    assert sorted(zip([row.doc_id for row in actual_rows], ids), key=repr) == sorted(
        expected, key=repr
    )

    manifest = read_manifest(spark, path).collect()
    assert len(manifest) > 8
    largest_shard = max(manifest, key=lambda entry: entry.n_tokens)
    with ShardReader(f"{path}/{largest_shard.file}") as reader:
        assert (
            reader.ids(250, 900).tolist()
            == sum(ids, [])[largest_shard.start :][250:900]
        )
    with pytest.raises(ValueError, match="not a complete file"):
        ShardReader(f"{path}/000000-0000-lost.ids")


def test_empty_input_writes_dataset_that_cannot_be_overwritten(spark, tmp_path):
    write_args = (table(spark, []), str(tmp_path), load_encoder(TOKENIZER_FILE), 1)
    write_token_files(*write_args)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        load_encoder(BYTE_LEVEL_FILE, by_word=True)


def test_token_report_matches_tokenizer(spark, small_dir):
    doc_ids, texts = zip(*sorted(read_rows(small_dir, "documents", "doc_id", "text")))
    ids = expected_token_ids(TOKENIZER_FILE, texts)
    checksums = [zlib.crc32(np.array(doc_token_ids, "<u4")) for doc_token_ids in ids]
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert_rows(token_report(spark, small_dir), list(expected))
