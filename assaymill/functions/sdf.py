"""Column expressions for parsing V2000 SDF records.

A record has three free-text header lines, a counts line, one fixed-width line per atom
and per bond, ``M  `` lines up to ``M  END``, and then tagged properties. Counts have
three digits, so no molecule has more than 999 atoms or 999 bonds.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from assaymill.functions.arrays import let_sql

# Record terminator: a line that is exactly "$$$$", including its line ending.
TERMINATOR_LINE = r"\$\$\$\$(?<![^\n]\$\$\$\$)(?:\r?\n|\z)"
NOT_BLANK = r"[^ \t\r\n]"

# Formal charges, indexed by the atom line's charge code (0 to 7).
_CHARGES = "array(0, 3, 2, 1, 0, -1, -2, -3)"

_PROPERTY_HEADER = r"\A>[^<\n]*<([^>\n]*)>"


def is_blank(text: str) -> Column:
    """Check whether the text is null or only has spaces, tabs and line endings."""
    return expr(f"{text} IS NULL OR {text} NOT RLIKE r'{NOT_BLANK}'")


def has_terminator(text: str) -> Column:
    """Check whether the text contains an SDF record terminator line."""
    return col(text).contains("$$$$") & col(text).rlike(TERMINATOR_LINE)


def with_lf_line_ends(text: str) -> Column:
    """Convert CRLF line endings to LF and ensure a trailing newline."""
    return expr(
        rf"replace({text}, '\r\n', '\n') || if(endswith({text}, '\n'), '', '\n')"
    )


def lines_of(text: str) -> Column:
    """Split the text into lines on LF or CRLF."""
    return expr(rf"split(replace({text}, '\r\n', '\n'), '\n')")


def _parse_int_field_sql(line: str, start: int) -> str:
    field = f"substring({line}, {start}, 3)"
    return rf"if({field} RLIKE r'\A *[0-9]+ *\z', int({field}), NULL)"


def atom_count(lines: str) -> Column:
    """Parse the atom count from the counts line; return null if malformed."""
    return expr(_parse_int_field_sql(f"get({lines}, 3)", 1))


def bond_count(lines: str) -> Column:
    """Parse the bond count from the counts line; return null if malformed."""
    return expr(_parse_int_field_sql(f"get({lines}, 3)", 4))


def end_line(lines: str) -> Column:
    """Return the 1-based position of the first ``M  END`` after the header, or null."""
    position = f"array_position(slice({lines}, 5, size({lines})), 'M  END')"
    return expr(let_sql("if(found > 0, int(found) + 4, NULL)", found=position))


def atoms(lines: str, n_atoms: str) -> Column:
    """Parse each atom's element and charge from a valid record, in record order."""
    return expr(
        f"""transform(slice({lines}, 5, {n_atoms}), line -> named_struct(
            'element', trim(substring(line, 32, 3)),
            'charge', coalesce(get({_CHARGES}, {_parse_int_field_sql("line", 37)}), 0)))"""
    )


def _parse_bonds_sql(lines: str, n_atoms: str, n_bonds: str) -> str:
    return f"""transform(slice({lines}, 5 + {n_atoms}, {n_bonds}), line -> named_struct(
        'atom_a', try_cast(substring(line, 1, 3) AS int),
        'atom_b', try_cast(substring(line, 4, 3) AS int),
        'bond_order', try_cast(substring(line, 7, 3) AS int)))"""


def bonds(lines: str, n_atoms: str, n_bonds: str) -> Column:
    """Parse each bond's endpoints and order from a valid record, as written."""
    return expr(_parse_bonds_sql(lines, n_atoms, n_bonds))


def first_structure_error(
    lines: str, n_atoms: str, n_bonds: str, end_line_no: str
) -> Column:
    """Return a non-blank record's first structural error code, or null if valid."""
    atoms_valid = rf"""forall(slice({lines}, 5, {n_atoms}),
        line -> substring(line, 32, 3) RLIKE r'\A *[A-Z][a-z]* *\z')"""
    # Reject signs and tabs first, because a cast would accept them.
    only_digits = rf"""array_join(
        transform(slice({lines}, 5 + {n_atoms}, {n_bonds}), line -> left(line, 9)), ''
    ) RLIKE r'\A[ 0-9]*+\z'"""
    bonds_valid = let_sql(
        f"""forall(parsed, b -> b.bond_order >= 1 AND b.bond_order <= 4
                AND b.atom_a != b.atom_b AND least(b.atom_a, b.atom_b) >= 1
                AND greatest(b.atom_a, b.atom_b) <= {n_atoms})
            AND {n_bonds} = size(array_distinct(transform(parsed,
                b -> least(b.atom_a, b.atom_b) * 1000 + greatest(b.atom_a, b.atom_b))))
        """,
        parsed=_parse_bonds_sql(lines, n_atoms, n_bonds),
    )
    is_terminated = f"""{end_line_no} IS NOT NULL
        AND startswith(get({lines}, 4 + {n_atoms} + {n_bonds}), 'M  ')"""
    return expr(f"""CASE
            WHEN array_contains({lines}, '$$$$') THEN 'glued'
            WHEN {n_atoms} IS NULL OR {n_bonds} IS NULL
                OR NOT contains(get({lines}, 3), 'V2000') THEN 'header'
            WHEN {n_atoms} = 0 THEN 'no_atoms'
            WHEN size({lines}) < 4 + {n_atoms} OR NOT {atoms_valid} THEN 'atoms'
            WHEN ({only_digits} AND {bonds_valid}) IS NOT TRUE THEN 'bonds'
            WHEN ({is_terminated}) IS NOT TRUE THEN 'no_end'
        END""")


def mol_block(lines: str, end_line_no: str) -> Column:
    """Return the record's lines up to and including ``M  END``, joined with LF."""
    return expr(rf"array_join(slice({lines}, 1, {end_line_no}), '\n')")


def property_blocks(lines: str, end_line_no: str) -> Column:
    """Parse each property block's tag and value in record order, keeping duplicates."""
    property_text = (
        rf"array_join(slice({lines}, {end_line_no} + 1, size({lines})), '\n')"
    )
    return expr(rf"""transform(
            filter(
                split(btrim(coalesce({property_text}, ''), '\n'), '\n\n+'),
                block -> block RLIKE r'{_PROPERTY_HEADER}'),
            block -> named_struct(
                'tag', regexp_extract(block, r'{_PROPERTY_HEADER}'),
                'value', regexp_extract(block, r'(?s)\n(.*)')))""")


def _trimmed_property_sql(blocks: str, tag: str) -> str:
    escaped = tag.replace("\\", "\\\\").replace("'", "\\'")
    return f"trim(get(filter({blocks}, block -> block.tag = '{escaped}'), 0).value)"


def compound_id(blocks: str, tag: str) -> Column:
    """Return the compound ID from the ``tag`` property, or null if missing or empty."""
    value = _trimmed_property_sql(blocks, tag)
    return expr(let_sql("if(given = '', NULL, given)", given=value))


def revision(blocks: str) -> Column:
    """Parse the ``revision`` property; return 0 unless it is one to nine digits."""
    value = _trimmed_property_sql(blocks, "revision")
    return expr(
        let_sql(r"if(given RLIKE r'\A[0-9]{1,9}\z', int(given), 0)", given=value)
    )


def property_map(blocks: str) -> Column:
    """Build a tag-to-value map, keeping the first value for duplicate tags."""
    return expr(f"""map_from_entries(filter({blocks},
            (block, k) -> array_position({blocks}.tag, block.tag) = k + 1))""")
