"""Tests for parsing structure records and deduplicating them by compound."""

import pytest

from assaymill.operators import compounds
from assaymill.schemas import COMPOUNDS, SCREEN_COMPOUNDS
from tests.builders import Drawing, collect_by_key, chain, records, rows, table

ETHANOL = chain("CCO")
VALID_RECORD = ETHANOL.record("CMP1")


def make_record_with_bonds(*bonds):
    return Drawing(ETHANOL.atoms, bonds).record("CMP1")


# All records are synthetic, and most are intentionally malformed.
STATUS_CASES = {
    "sound": (VALID_RECORD, "ok"),
    "CRLF": (VALID_RECORD.replace("\n", "\r\n"), "ok"),
    "no last line end": (VALID_RECORD.rstrip("\n"), "ok"),
    "single atom": (chain("C").record("CMP1"), "ok"),
    "touching counts": (chain("C" * 120).record("CMP1"), "ok"),
    "charge line": (VALID_RECORD.replace("M  END", "M  CHG  1   3  -1\nM  END"), "ok"),
    "end line as title": (ETHANOL.record("CMP1", title="M  END"), "ok"),
    "value ends in dollars": (ETHANOL.record("CMP1", note="costs $$$$"), "ok"),
    "short atom line": (VALID_RECORD.replace("O   0  0  0  0", "O"), "ok"),
    "null": (None, "empty"),
    "blank": (" \t\r\n\n", "empty"),
    "two records": (f"{VALID_RECORD}$$$$\n{VALID_RECORD}", "glued"),
    "three lines": ("a\nb\nc", "header"),
    "V3000": (VALID_RECORD.replace("V2000", "V3000"), "header"),
    "signed count": (VALID_RECORD.replace("  3  2  0", " +3  2  0"), "header"),
    "foreign digit": (VALID_RECORD.replace("  3  2  0", "  ٣  2  0"), "header"),
    "no atoms": (Drawing([]).record("CMP1"), "no_atoms"),
    "wildcard": (chain("C*O").record("CMP1"), "atoms"),
    "capitals": (chain(["C", "CL"]).record("CMP1"), "atoms"),
    "cut in the atoms": ("\n".join(VALID_RECORD.split("\n")[:6]), "atoms"),
    "cut in the bonds": ("\n".join(VALID_RECORD.split("\n")[:8]), "bonds"),
    "unknown atom": (make_record_with_bonds((1, 4, 1)), "bonds"),
    "atom zero": (make_record_with_bonds((0, 1, 1)), "bonds"),
    "loop": (make_record_with_bonds((2, 2, 1)), "bonds"),
    "order five": (make_record_with_bonds((1, 2, 5)), "bonds"),
    "reversed repeat": (make_record_with_bonds((1, 2, 1), (2, 1, 2)), "bonds"),
    "signed bond": (VALID_RECORD.replace("  1  2  1  0", " +1  2  1  0"), "bonds"),
    "bond without order": (VALID_RECORD.replace("  1  2  1  0", "  1  2"), "bonds"),
    "unannounced bond": (VALID_RECORD.replace("  3  2  0", "  3  1  0"), "no_end"),
    "padded end": (VALID_RECORD.replace("M  END", "M  END "), "no_end"),
    "no id": (ETHANOL.record(None), "no_id"),
    "blank id": (ETHANOL.record("  "), "no_id"),
}


@pytest.fixture(scope="module")
def statuses(spark):
    records_df = records(spark, [text for text, _ in STATUS_CASES.values()])
    actual = rows(compounds.parse_records(records_df), "record_id", "status")
    return {
        case: status for case, (_, status) in zip(STATUS_CASES, actual, strict=True)
    }


@pytest.mark.parametrize("case", STATUS_CASES)
def test_status_reports_first_parse_error(statuses, case):
    assert statuses[case] == STATUS_CASES[case][1]


def test_properties_keep_the_first_value_of_each_tag(spark):
    tail = (
        "\n> <note>\n first\n> second \n\n\n>  <note>  (2)\nlater\n\nstray\n\n"
        "> <Note>\n\n> <größe>\nµ"
    )
    texts = [ETHANOL.block() + tail.replace("\n", "\r\n"), None, f"no end{tail}"]
    assert rows(compounds.record_properties(records(spark, texts), ["record_id"])) == [
        (0, "Note", "", 1),
        (0, "größe", "µ", 1),
        (0, "note", " first\n> second ", 2),
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_keeps_max_revision_then_max_mol_block_in_any_order(spark, step):
    ion = Drawing([("N", 1), ("O", -3), ("H", 0)], [(1, 3, 1)])
    texts = [
        chain("CC").record("A", revision=9),
        ion.record(" A ", revision=" 010 "),
        chain("CS").record("A", revision="1234567890"),
        chain("C*").record("A", revision=99),
        chain("CC").record("a", title="x", revision="two"),
        chain("CN").record("a", title="y").replace("\n", "\r\n"),
    ]
    parsed_df = compounds.parse_records(records(spark, texts[::step]))
    result_df = compounds.compound_table(compounds.current_records(parsed_df), "lab")
    assert dict(result_df.dtypes) == COMPOUNDS
    columns = ["dataset", "revision", "mol_block", "n_atoms", "net_charge", "n_records"]
    assert rows(result_df, "compound_id", *columns, "properties.revision") == [
        ("A", "lab", 10, ion.block(), 3, -2, 3, " 010 "),
        ("a", "lab", 0, chain("CN").block("y"), 2, 0, 2, None),
    ]


def test_substances_do_not_require_an_embedded_compound_id(spark):
    blocks = {7: ETHANOL.block(), -8: VALID_RECORD, 9: None, 10: chain("C*").block()}
    input_rows = [{"substance_id": n, "mol_block": text} for n, text in blocks.items()]
    parsed_df = compounds.parse_substances(table(spark, SCREEN_COMPOUNDS, input_rows))
    assert set(collect_by_key(compounds.substance_table(parsed_df))) == {
        "SUB7",
        "SUB-8",
    }
    rejected = rows(compounds.rejected_records(parsed_df), "substance_id", "status")
    assert rejected == [(9, "empty"), (10, "atoms")]
