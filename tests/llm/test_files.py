"""Files, vectors and URLs: exact round trips and brute-force comparisons on
rows made up for the tests."""

import random
import zipfile

import numpy as np
from pyarrow import fs

from isotherm.llm.token_ids import read_vocabulary
from isotherm.llm.token_store import TokenFile, TokenWriter, read_token_index, write_token_files
from isotherm.llm.url_rules import judge_urls
from isotherm.llm.vector_search import fit_index, nearest_neighbours, usable_vectors
from isotherm.llm.web_archive import read_archives, write_archives
from isotherm.llm.zip_archive import ZipArchive


def test_token_file_round_trip(tmp_path):
    random_ids = np.random.default_rng(1)
    texts = [random_ids.integers(0, high, n).astype("<u4") for high, n in ((9, 5000), (2**32, 700), (1, 0), (50257, 3000))]
    uri = f"file://{tmp_path}/t.ids"
    writer = TokenWriter(uri)
    writer.add([3, 4, None, 9], [t.tobytes() for t in texts])
    writer.close()
    file = TokenFile(uri)
    for (name, _, ids), want, text in zip(file.documents(), [3, 4, None, 9], texts, strict=True):
        assert name == want and (ids == text).all()
    assert (file.read(4990, 5010) == np.concatenate(texts)[4990:5010]).all()


def test_token_files_keep_order(spark):
    docs = spark.createDataFrame([(k, None if k == 3 else "word " * k) for k in range(40)], "doc_id long, text string")
    rows = sorted(read_token_index(write_token_files(docs.repartition(5), read_vocabulary(spark))).collect())
    assert [r.doc_id for r in rows] == list(range(40)) and rows[3].n_tokens == 1
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows[:-1]]).tolist()


def test_zip_members_are_read_in_place(tmp_path):
    path = f"{tmp_path}/a.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.comment = b"a comment"
        with archive.open("big", "w", force_zip64=True) as member:
            member.write(b"0123456789" * 100)
        archive.writestr("é/small", b"xyz")
    archive = ZipArchive(fs.LocalFileSystem().open_input_file(path))
    assert archive.read("big", 995) == b"56789" and archive.read("big", 3, 4) == b"3456"
    assert archive.read("é/small") == b"xyz"


def test_archived_pages(spark):
    pages = [(1, "http://a.org/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "b\r\nX: y", None), (4, "", ""), (None, "u", "<p>é</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    rows = {r.page_id: r for r in read_archives(write_archives(table)).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {
        1: ("response", None, 9),
        2: ("revisit", 1, 9),
        3: ("response", None, 0),
        4: ("revisit", 3, 0),
        None: ("response", None, 9),
    }
    assert bytes(rows[1].payload).decode() == "<p>é</p>" and rows[2].payload_digest == rows[1].payload_digest
    assert write_archives(table.limit(0)).count() == 0


def test_recall_of_vector_search(spark):
    random_values = np.random.default_rng(3)
    data = random_values.normal(size=(1200, 24))
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(data)]
    rows += [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24)]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    queries = vectors.filter("vec_id % 50 = 0")
    found = nearest_neighbours(vectors, queries, fit_index(vectors, lists=32), k=5, probes=16, chunk_rows=100).collect()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1200, 50):
        cosines = unit @ unit[query]
        cosines[query] = -2
        mine = {r.vec_id: r.score for r in found if r.query_id == query}
        assert len(mine) == 5 and all(abs(cosines[k] - s) < 1e-12 for k, s in mine.items())
        hits += len(set(np.argsort(-cosines)[:5]) & set(mine))
    assert hits >= 0.9 * 5 * 24
    few = vectors.filter("vec_id < 3")
    assert nearest_neighbours(few, few, fit_index(few), k=5).count() == 6


def test_urls(spark):
    urls = ["http://A.Example.org/es/1", "x://org", "https://b.org/x?y", "no url", None, "http://c.com/de/spam#z", "http://d.net/spam"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert rows[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert rows[1] == ("org", "", None, "allow") and rows[2] == ("b.org", "/x", "org/", "allow")
    assert rows[3][:3] == rows[4][:3] == ("", "", None)
    assert rows[5][2:] == ("com/de/", "block")
    assert rows[6][2:] == (None, "block")
