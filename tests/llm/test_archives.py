"""Captures put together from records, whichever record names the other."""

import gzip

from perfseries.llm import warc


def record(kind, name, *concurrent):
    fields = [f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", *[f"WARC-Concurrent-To: {c}" for c in concurrent], "Content-Length: 2"]
    return ("WARC/1.1\r\n" + "\r\n".join(fields) + "\r\n\r\nab\r\n\r\n").encode()


def test_records_are_linked_in_both_directions(spark, tmp_path):
    """Made-up records: a names its response, b is named by it, c names two others, d and e name a missing one, f is alone."""
    archive = [record("response", "1"), record("request", "a", "1"), record("metadata", "a2", "1"), record("metadata", "a3", "1"),
               record("response", "2", "b"), record("request", "b"), record("metadata", "b2", "b", "2"),
               record("revisit", "3"), record("request", "c", "x", "3"),
               record("request", "d", "9"), record("metadata", "e", "9"), record("request", "f"), record("warcinfo", "i")]
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(b"".join(archive)))
    rows = warc.assemble_captures(warc.read_archives(spark, str(tmp_path))).collect()
    ids = lambda part: [p.record_id for p in part or []]
    assert {r.capture_id: (r.response is not None, ids(r.requests), ids(r.metadata)) for r in rows} == {
        "1": (True, ["a"], ["a2", "a3"]), "2": (True, ["b"], ["b2"]), "3": (True, ["c"], []), "9": (False, ["d"], ["e"]), "f": (False, ["f"], [])}
    assert len(rows) == 5
