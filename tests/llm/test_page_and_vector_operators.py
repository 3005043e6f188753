"""Archives by round trip, vector operators against brute force. All rows are made up."""

import base64
import hashlib
import sys

import numpy as np
import pandas as pd
import pytest

from aerolag.llm import vector_graph, vector_search, warc


def test_archives_return_every_page(spark, tmp_path):
    long = "<p>é" * 60_000
    html = ["<p>a", "<p>a", None, "", long, "WARC/1.1\r\n\r\n\r\nContent-Length: 5", long, "<p>b"]
    rows = [(i, None if i == 3 else f"http://x/{i}\r\n", h) for i, h in enumerate(html)]
    warc.write_archives(spark.createDataFrame([*rows, rows[4]], "page_id long, url string, html string"), str(tmp_path / "w"), 1)
    found = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        i = int(r.uri.split(":")[2])
        data = (html[i] or "").encode()
        assert r.payload_bytes == len(data)
        assert r.digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.type == ("revisit" if i in (1, 6) else "response")
        assert r.payload is None if i in (1, 6) else bytes(r.payload) == data
    assert {r.refers_to.split(":")[2] for r in found if r.refers_to} == {"0", "4"}


def test_damaged_records_raise_errors():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <u>\r\nContent-Length: 9\r\n\r\nshort"
    with pytest.raises(ValueError, match="cut short"):
        list(warc.parse_archive(record))
    with pytest.raises(ValueError, match="chunk"):
        warc.http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabcdef\r\n0\r\n\r\n")


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(6)
    base = rng.standard_normal((700, 16))
    crowd = base[0] + 0.05 * rng.standard_normal((120, 16))
    return np.vstack([base, crowd, base[:30], base[:20] * 3])


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [float("inf")] + [1.0] * 15), (9004, [None] * 16)]
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")


def test_vector_links_reach_the_recall(table, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= vector_graph.COSINE).sum(1) - 1
    found = vector_graph.linked_vectors(table).toPandas().set_index("vec_id").sort_index()
    own = found.loc[: len(vectors) - 1]
    assert (own.n_links.to_numpy() <= true).all() and own.n_links.sum() >= 0.9 * true.sum()
    assert (own.component_id.loc[700:819] == 0).mean() > 0.9
    assert (found.loc[9000:].n_links == 0).all() and found.loc[9000:].kept.all()


def test_links_of_a_crowd_of_copies_are_complete(spark):
    rng = np.random.default_rng(8)
    one = rng.normal(size=16)
    vectors = [one * (1 + i % 2) for i in range(1000)] + list(rng.normal(size=(100, 16)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = vector_graph.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id").sort_index()
    assert (found.n_links.loc[:999] == 999).all() and (found.component_id.loc[:999] == 0).all()
    assert found.kept.sum() == 101


def test_rare_links_are_found_across_many_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 25)
    rng = np.random.default_rng(14)
    base = vector_graph.unit_rows(rng.standard_normal((3000, 64)))
    aside = rng.standard_normal((150, 64))
    aside = vector_graph.unit_rows(aside - (aside * base[:150]).sum(1, keepdims=True) * base[:150])
    vectors = np.vstack([base, 0.91 * base[:150] + (1 - 0.91**2) ** 0.5 * aside])
    assert len(vector_graph.pick_centres(base, 1 + len(vectors) // 25)) > 100
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_graph.linked_vectors(rows).toPandas().set_index("vec_id").sort_index()
    assert found.n_links.sum() <= 300 and (found.component_id.loc[3000:] == np.arange(150)).mean() >= 0.9


def test_neighbours_are_pruned_for_many_vectors_at_a_time():
    rng, calls = np.random.default_rng(6), []
    shard = pd.DataFrame({"vec_id": np.arange(1_000), "embedding": list(rng.standard_normal((1_000, 16)))})
    sys.setprofile(lambda frame, event, arg: calls.append(event) if event.endswith("call") else None)
    lists = vector_graph._build(shard)
    sys.setprofile(None)
    assert len(lists) == len(shard) and len(calls) < 10 * len(shard)


def test_too_few_links_raise_an_error(table, monkeypatch):
    monkeypatch.setattr(vector_graph, "RECALL", 1.1)
    with pytest.raises(RuntimeError, match="links"):
        vector_graph.linked_vectors(table).collect()


def test_nearest_vectors_reach_the_recall(table, vectors):
    found = vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0")).toPandas()
    hits = total = 0
    for query, rows in found.groupby("query_id"):
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        apart[query] = np.inf
        best = np.lexsort((np.arange(len(apart)), apart))[:10]
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 11))
        assert np.allclose(rows.score, apart[rows.vec_id])
        hits += len(set(best) & set(rows.vec_id))
        total += 10
    assert total == 10 * len(range(0, len(vectors), 50)) and hits >= 0.9 * total


def test_few_candidates_are_all_returned(table):
    few = table.where("vec_id < 4 or vec_id >= 9000")
    assert vector_search.nearest_vectors(few, few).count() == 12
    assert vector_search.nearest_vectors(few.limit(0), few).count() == 0


def test_rows_in_many_slices_and_repeated_queries(table, vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    queries = table.where("vec_id % 10 = 0")
    found = vector_search.nearest_vectors(table, queries.union(queries)).toPandas()
    assert found.groupby("query_id")["rank"].apply(sorted).map(lambda r: r == list(range(1, 11))).all()
    assert not found.duplicated(["query_id", "vec_id"]).any()
    first = found[found["rank"] == 1].set_index("query_id").score
    for query, score in first.items():
        assert score >= np.delete(np.sqrt(((vectors - vectors[query]) ** 2).sum(1)), query).min() - 1e-9
    assert found.query_id.nunique() == len(range(0, len(vectors), 10))
