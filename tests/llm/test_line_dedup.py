from collections import defaultdict

from pyspark.sql import functions as F

from reelindex.llm.line_dedup import (
    merge_sketches,
    remove_boilerplate,
    build_site_sketches,
)
from tests.llm.corpora import make_corpus_df, make_edge_case_documents
from tests.support.tables import assert_same_rows


def reference_line_dedup(rows, min_sites: int) -> list[tuple]:
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\x0b\x0c\r")] |= {site} - {None}
    sites_by_line[""] = set()
    result = []
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        removed_indices = [
            i
            for i, line in enumerate(lines)
            if len(sites_by_line[line.strip(" \t\x0b\x0c\r")]) >= min_sites
        ]
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result.append(
            (
                doc_id,
                len(lines),
                len(removed_indices),
                removed_indices,
                None if text is None else cleaned_text,
            )
        )
    return result


def test_removes_only_lines_meeting_min_sites_threshold(spark):
    rows = [
        (doc_id, text, f"site{i % 5}")
        for i, (doc_id, text) in enumerate(make_edge_case_documents())
    ]
    rows += [(100 + n, f"own footer\nstory {n}\nown footer", "hot") for n in range(50)]
    rows += [
        (200, "cookies\n\ntwo sites\ncookies", "a"),
        (201, " cookies\r\ntwo sites\n", ""),
        (202, "cookies", "c"),
    ]
    rows += [(203, "two sites\ncookies", None), (None, "cookies\nmine", "a")]
    rows += [(202, "cookies", "c"), (202, "other", "c")]
    expected = reference_line_dedup(rows, 3)
    assert (200, 4, 2, [0, 3], "\ntwo sites") in expected
    assert_same_rows(
        remove_boilerplate(make_corpus_df(spark, rows), min_sites=3), expected
    )


def test_exact_counts_override_inaccurate_merged_sketch_estimates(spark):
    site_counts = [1000, 2998, 2999, 3000, 3001, 4000]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site{site}",
        )
        for site in range(4000)
    ]
    documents_df = make_corpus_df(spark, rows)
    sketches_df = merge_sketches(
        *(
            build_site_sketches(documents_df.filter(predicate))
            for predicate in ("doc_id < 2500", "doc_id > 1500")
        )
    )
    assert (
        sorted(
            row[0]
            for row in sketches_df.select(F.hll_sketch_estimate("sites")).collect()
        )
        != site_counts
    )
    assert_same_rows(
        remove_boilerplate(documents_df, min_sites=3000, sketches=sketches_df),
        reference_line_dedup(rows, 3000),
    )
