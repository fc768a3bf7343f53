"""Lines rebuilt from file chunks equal a direct read of the joined bytes."""

import random

from ebbflow.operators.files import file_lines


def _expected(files: dict[str, bytes]):
    out = set()
    for name, data in files.items():
        pos = 0
        while True:
            nl = data.find(b"\n", pos)
            if nl < 0:
                break
            line = data[pos:nl]
            if line.endswith(b"\r"):
                line = line[:-1]
            if line:
                out.add((name, pos, line.decode("utf-8")))
            pos = nl + 1
    return out


def test_chunks_cut_anywhere_give_whole_lines(spark):
    rnd = random.Random(11)
    # made-up file contents: multi-byte characters, empty lines, carriage returns
    words = ["alpha", "über", "光谷", "x", "", "ß\r", "long" * 30]
    files = {}
    for name in ("0.txt", "1.txt", "2.txt"):
        text = "\n".join(" ".join(rnd.choice(words) for _ in range(rnd.randint(0, 6)))
                         for _ in range(40))
        files[name] = text.encode("utf-8") + (b"\n" if name != "2.txt" else b"tail without newline")
    chunks, append_id = [], 0
    for name, data in files.items():
        pos = 0
        while pos < len(data):
            # cuts fall anywhere, also inside multi-byte characters
            step = rnd.randint(1, 40)
            chunks.append((append_id, name, pos, bytearray(data[pos:pos + step])))
            append_id += 1
            pos += step
    rnd.shuffle(chunks)
    df = spark.createDataFrame(chunks, "append_id long, file_name string, byte_offset long, chunk binary")
    got = {(r.file_name, r.byte_offset, r.line) for r in file_lines(df, rows_per_block=16).collect()}
    assert got == _expected(files)


import pytest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tail_files_job_equals_direct_read(spark, data_root, folder):
    from ebbflow.plans.files import tail_files
    data = f"{data_root}/{folder}"
    chunks = spark.read.parquet(f"{data}/file_appends.parquet").collect()
    joined: dict[str, bytes] = {}
    for r in sorted(chunks, key=lambda r: (r.file_name, r.byte_offset)):
        assert len(joined.get(r.file_name, b"")) == r.byte_offset
        joined[r.file_name] = joined.get(r.file_name, b"") + bytes(r.chunk)
    want = {(name, pos, f"{name}: {line}") for name, pos, line in _expected(joined)}
    got = {(r.file_name, r.byte_offset, r.value) for r in tail_files(spark, data).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resumable_ingest_is_feed_plus_file_lines(spark, data_root, folder):
    from ebbflow.plans.files import resumable_ingest
    data = f"{data_root}/{folder}"
    feed = {("feed", None, r.line_id, r.value)
            for r in spark.read.parquet(f"{data}/word_lines.parquet").collect()}
    chunks = spark.read.parquet(f"{data}/file_appends.parquet").collect()
    joined: dict[str, bytes] = {}
    for r in sorted(chunks, key=lambda r: (r.file_name, r.byte_offset)):
        joined[r.file_name] = joined.get(r.file_name, b"") + bytes(r.chunk)
    files = {("file", name, pos, f"{name}: {line}") for name, pos, line in _expected(joined)}
    got = [(r.source, r.file_name, r.position, r.value) for r in resumable_ingest(spark, data).collect()]
    assert len(got) == len(set(got))
    assert set(got) == feed | files
