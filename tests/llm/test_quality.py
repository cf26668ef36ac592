import pytest

from reelindex.llm.quality import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
    QualityLedger,
)
from tests.llm import plain
from tests.llm.corpora import make_corpus_df, make_edge_case_documents, make_random_text
from tests.support.tables import assert_same_rows, collect_rows

CLEAN_TEXT = make_random_text(0, 60)
# Synthetic low-quality and offensive texts, each designed to fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "too_short": make_random_text(1, 19),
    "repeated_passages": f"{make_random_text(2, 20)} {make_random_text(2, 20)}",
    "symbols": CLEAN_TEXT.replace(" ", "$ "),
    "repeated_lines": "\n".join(
        f"{make_random_text(seed, 4)}\nclick here today" for seed in range(10, 16)
    ),
    "word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "\n".join(
        f"- {make_random_text(seed, 9)}" for seed in range(20, 24)
    ),
    "teasers": "\n".join(f"{make_random_text(seed, 9)}..." for seed in range(30, 34)),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "too_long": make_random_text(3, 100_001, "abcdefgh"),
    "blocked_words": f"{CLEAN_TEXT} Moron!",
    "flagged_words": f"Zorblé, {CLEAN_TEXT} zorblé",
}
ROWS = list(
    enumerate(
        [
            *FAILING_TEXT_BY_RULE.values(),
            CLEAN_TEXT,
            make_random_text(4, 20),
            None,
            "NO $$$ IDIOT",
            f"{CLEAN_TEXT} oxymoron zorblé",
        ]
    )
)


@pytest.fixture(scope="module")
def ledger(spark):
    return QualityLedger.build(
        make_corpus_df(spark, ROWS),
        blocked_words=["idiot", "moron"],
        flagged_words=["zorblé"],
    )


def collect_failed_rules(ledger: QualityLedger) -> list[set[str]]:
    return [
        set(row[1])
        for row in ledger.entries.select("doc_id", ledger.failed_rules())
        .orderBy("doc_id")
        .collect()
    ]


def test_quality_metrics_match_reference(spark):
    rows = make_edge_case_documents()
    entries_df = QualityLedger.build(make_corpus_df(spark, rows)).entries
    metrics_df = entries_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        metrics_df, [(doc_id, *plain.base_measurements(text)) for doc_id, text in rows]
    )


def test_each_rule_sets_a_distinct_bit(ledger):
    multiple_failures = {"too_short", "symbols", "shouting", "blocked_words"}
    assert list(FAILING_TEXT_BY_RULE) == [rule.name for rule in RULES]
    assert collect_failed_rules(ledger) == [
        *({name} for name in FAILING_TEXT_BY_RULE),
        set(),
        set(),
        {"too_short"},
        multiple_failures,
        set(),
    ]


@pytest.mark.parametrize("policy", [BASE_POLICY, STANDARD_POLICY, STRICT_POLICY])
def test_saved_ledger_filters_documents_by_policy(spark, ledger, policy, out):
    ledger.save(out)
    passing_rows = [
        row
        for row, failed_rules in zip(ROWS, collect_failed_rules(ledger), strict=True)
        if not failed_rules & policy.rules
    ]
    assert_same_rows(
        QualityLedger.load(spark, out).filter(make_corpus_df(spark, ROWS), policy),
        make_corpus_df(spark, passing_rows),
    )


def test_ablations_match_toggling_each_rule(ledger):
    failures_per_doc = collect_failed_rules(ledger)
    ablations = {
        row["rule"]: row for row in collect_rows(ledger.ablations(STANDARD_POLICY))
    }
    for name in FAILING_TEXT_BY_RULE:
        toggled_rules = STANDARD_POLICY.rules ^ {name}
        changed_word_counts = [
            len(plain.words(text))
            for (_, text), failed_rules in zip(ROWS, failures_per_doc, strict=True)
            if bool(failed_rules & toggled_rules)
            != bool(failed_rules & STANDARD_POLICY.rules)
        ]
        assert ablations[name]["enforced"] == (name in STANDARD_POLICY.rules)
        assert ablations[name]["n_failed"] == sum(
            name in failed_rules for failed_rules in failures_per_doc
        )
        assert (ablations[name]["n_changed"], ablations[name]["words_changed"]) == (
            len(changed_word_counts),
            sum(changed_word_counts),
        )


def test_rejects_policy_with_unknown_rule(ledger):
    with pytest.raises(ValueError, match="rhymes"):
        ledger.passes(Policy(9, frozenset({"rhymes"})))
