"""Circular fingerprint codes: hashes of each atom's environment at increasing radii."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct

from assaymill.functions.arrays import let_sql, value_counts_sql

# Molecules with equal codes at this radius are treated as the same structure.
STRUCTURE_RADIUS = 3


def _atom_environments_sql(graph: str, max_radius: int) -> str:
    levels = {"codes_0": f"""transform({graph}, atom -> substring(md5(concat(
            atom.element, ',', atom.charge, ',', size(atom.neighbours))), 1, 16))"""}
    for radius in range(1, max_radius + 1):
        prev_codes = f"codes_{radius - 1}"
        neighbour_codes = f"""sort_array(zip_with(atom.orders, atom.neighbours,
            (o, n) -> concat(array('|1', '|2', '|3', '|4')[o - 1], {prev_codes}[n])))"""
        levels[f"codes_{radius}"] = f"""transform({graph}, (atom, k) ->
            substring(md5(concat_ws('', {prev_codes}[k], {neighbour_codes})), 1, 16))"""
    return let_sql(f"array({', '.join(levels)})", **levels)


def atom_environments(graph: str, max_radius: int) -> Column:
    """Return every atom's environment code at each radius from 0 to ``max_radius``.

    A code is the first 16 hex digits of an MD5 hash. Radius 0 hashes element, charge
    and degree; each further radius adds the sorted bond orders and codes of the
    neighbours, so codes are independent of atom numbering.
    """
    return expr(_atom_environments_sql(graph, max_radius))


def _codes(environments: str, radius: int) -> str:
    return f"flatten(slice({environments}, 1, {radius + 1}))"


def code_counts(environments: str, radius: int) -> Column:
    """Count the occurrences of each code at radii 0 to ``radius``."""
    return expr(value_counts_sql(_codes(environments, radius)))


def distinct_environment_codes(graph: str, radius: int) -> Column:
    """Return the sorted, distinct codes at radii 0 to ``radius``."""
    codes = f"flatten({_atom_environments_sql(graph, radius)})"
    return expr(f"sort_array(array_distinct({codes}))")


def digest_prefix_sql(hex_digest: str) -> str:
    """Return SQL parsing a digest's first eight hex digits as an unsigned integer."""
    return f"bigint(conv(substring({hex_digest}, 1, 8), 16, 10))"


def fingerprint_bit_sql(hex_digest: str, width: int | str) -> str:
    """Return SQL for a digest's bit index in a fingerprint of ``width`` bits."""
    return f"int({digest_prefix_sql(hex_digest)} % {width})"


def folded_bits(environments: str, radius: int, width: int) -> Column:
    """Fold the codes at radii 0 to ``radius`` into sorted, distinct bit indices."""
    codes = f"array_distinct({_codes(environments, radius)})"
    bits = f"transform({codes}, code -> {fingerprint_bit_sql('code', width)})"
    return expr(f"sort_array(array_distinct({bits}))")


def codes_to_longs(codes: str) -> Column:
    """Losslessly convert an array of codes to 64-bit integers for faster joins."""
    return expr(f"transform({codes}, code -> bigint(conv(code, 16, -10)))")


def structure_key(graph: str) -> Column:
    """Return a structure hash that is independent of atom order and coordinates."""
    codes = f"{_atom_environments_sql(graph, STRUCTURE_RADIUS)}[{STRUCTURE_RADIUS}]"
    return expr(f"md5(concat_ws('', sort_array({codes})))")


def pack_codes(codes: str) -> Column:
    """Pack circular codes as longs to halve shuffle size; keep others as strings."""
    is_circular = r"(code RLIKE r'\A[0-9a-f]{16}\z') IS TRUE"
    return struct(
        codes_to_longs(f"filter({codes}, code -> {is_circular})").alias("numbers"),
        expr(f"filter({codes}, code -> NOT ({is_circular})) AS others"),
    )


def unpacked(packed: str) -> Column:
    """Unpack the output of ``pack_codes``, returning the circular codes first."""
    hex_codes = f"transform({packed}.numbers, n -> lower(lpad(hex(n), 16, '0')))"
    return expr(f"concat({hex_codes}, {packed}.others)")
