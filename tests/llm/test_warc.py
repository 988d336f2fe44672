import base64
import hashlib
import os

from newslake.llm.warc import read_archives, write_archives

# Made-up pages: equal payloads, nulls, a repeated row, odd addresses and a long page.
PAGES = [(1, "http://a/ü x", "<p>same</p>"), (7, "http://b\r\nWARC-Type: no", "<p>same</p>"), (3, None, None), (4, "u", ""),
         (5, "v", "é\r\n\r\nWARC/1.1"), (9, "w", "long " * 200000), (7, "http://b\r\nWARC-Type: no", "<p>same</p>"),
         (None, "n", "<p>same</p>"), (2**60, "far", "x")]


def expected():
    top, seen, out = {}, set(), []
    for page, _, html in PAGES:
        if page is not None:
            top[html or ""] = max(page, top.get(html or "", page))
    for page, _, html in PAGES:
        data, first = (html or "").encode(), top[html or ""]
        kept = page == first and first not in seen
        seen.add(page)
        out.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "response" if kept else "revisit", None if kept else first))
    return sorted(out, key=str)


def archive(spark, folder, parts, **sizes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(parts)
    return sorted(tuple(r) for r in write_archives(pages, folder, **sizes).collect())


def test_round_trip_and_same_bytes(spark, tmp_path):
    first = archive(spark, f"file://{tmp_path}/a", 3, file_bytes=300, shard_bytes=1200)
    second = archive(spark, f"file://{tmp_path}/b", 2, file_bytes=300, shard_bytes=1200)
    assert first == second and len(first) > 3
    for name, _, size, sha in first:
        data = open(f"{tmp_path}/a/{name}", "rb").read()
        assert len(data) == size and hashlib.sha256(data).hexdigest() == sha
    assert not [f for f in os.listdir(f"{tmp_path}/a") if f.endswith("partial")]
    got = sorted((tuple(r) for r in read_archives(spark, f"file://{tmp_path}/a").collect()), key=str)
    assert got == expected()


def test_leftovers_are_not_read(spark, tmp_path):
    archive(spark, str(tmp_path / "c"), 2)
    (tmp_path / "c" / "pages-00009-00000.warc.gz").write_bytes(b"left over from a lost task")
    assert read_archives(spark, str(tmp_path / "c")).count() == len(PAGES)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "d"))
    assert read_archives(spark, str(tmp_path / "d")).count() == 0
