"""Dimension tables built from the reference files, with their key checks.

Geography (states, districts, postal areas and the district-postal link) comes from the
postal-code file, the demographic groups from their definition file and the population
from the wide population file. Each table keeps the first valid line per key; the
quarantine (:func:`dimension_rejects`) lists every line whose value a table did not take.
All of these tables are bounded by the size of the reference files, not by the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import int_text, text_fits
from epiframe.operators.keys import first_per_key, first_reason, null_safe_equal

# Column widths of the stored dimension tables.
STATE_CODE_WIDTH = 2
NAME_WIDTH = 255
GROUP_ID_WIDTH = 6
SEX_WIDTH = 1

# Age bands of the demographic groups, in the order of the wide population columns
# (suffixes 0 to 5), and the two sex letters in column order (men first).
AGE_BANDS = ("00_04", "05_14", "15_34", "35_59", "60_79", "80_pl")
SEXES = ("m", "w")

REASON_BAD_VALUE = "bad_value"
REASON_UNKNOWN_PARENT = "unknown_parent"
REASON_DUPLICATE_KEY = "duplicate_key"


def population_columns(sexes: Sequence[str] = SEXES) -> list[tuple[str, str]]:
    """Pairs of (wide column, group id): ``m_0`` -> ``m00_04`` ... ``w_5`` -> ``w80_pl``.

    Every group reads the columns of its own sex.
    """
    return [(f"{sex}_{i}", f"{sex}{band}") for sex in sexes for i, band in enumerate(AGE_BANDS)]


# ---------------------------------------------------------------- states


def _state_value_ok(name_col: str = "state") -> Column:
    code = F.col("state_code")
    return code.isNotNull() & text_fits(code, STATE_CODE_WIDTH) & text_fits(name_col, NAME_WIDTH)


def dim_states(postal: DataFrame) -> DataFrame:
    """Distinct states (code, name); the lowest valid line wins a code.

    A line is valid when its code is present and at most two characters and its name
    at most 255; a later spelling of the same code loses.
    """
    candidates = postal.where(_state_value_ok()).select(
        "line_no", "state_code", F.col("state").alias("state_name")
    )
    return first_per_key(candidates, ["state_code"]).select("state_code", "state_name")


# ---------------------------------------------------------------- districts


def _district_lines(postal: DataFrame) -> DataFrame:
    return postal.select(
        "line_no",
        int_text("community_code").alias("district_id"),
        "state_code",
        F.col("community").alias("district_name"),
    )


def dim_districts(postal: DataFrame, states: DataFrame) -> DataFrame:
    """Districts with state and name; the lowest valid line wins a district.

    Valid lines have an integer district code (``01006`` and ``1006`` are one
    district), a state code that is null or a stored state, and a name of at most 255
    characters. A null state code is kept as null.
    """
    lines = _district_lines(postal).where(F.col("district_id").isNotNull() & text_fits("district_name", NAME_WIDTH))
    known_state = states.select(F.col("state_code").alias("_state"))
    valid = lines.join(known_state, lines.state_code == known_state._state, "left").where(
        F.col("state_code").isNull() | F.col("_state").isNotNull()
    )
    picked = first_per_key(valid.drop("_state"), ["district_id"])
    return picked.select("district_id", "state_code", "district_name")


# ---------------------------------------------------------------- postal areas and links


def dim_postal_areas(postal: DataFrame) -> DataFrame:
    """Distinct postal codes as integers; leading zeros are lost, bad codes give nothing."""
    return (
        postal.select(int_text("zipcode").alias("postal_code"))
        .where(F.col("postal_code").isNotNull())
        .distinct()
    )


def bridge_district_postal(postal: DataFrame, districts: DataFrame) -> DataFrame:
    """Distinct (district, postal code) pairs of stored districts: a many-to-many link."""
    pairs = postal.select(
        int_text("community_code").alias("district_id"), int_text("zipcode").alias("postal_code")
    ).where(F.col("district_id").isNotNull() & F.col("postal_code").isNotNull())
    return pairs.join(districts.select("district_id"), "district_id", "left_semi").distinct()


# ---------------------------------------------------------------- demographic groups


def dim_demographic_groups(groups: DataFrame) -> DataFrame:
    """Group definitions: sex and inclusive age band per group id; the first row wins.

    The definition file has no line numbers, so "first" follows the file's row order
    as read (a single small file keeps its order).
    """
    valid = groups.where(
        F.col("group_id").isNotNull()
        & text_fits("group_id", GROUP_ID_WIDTH)
        & text_fits("sex", SEX_WIDTH)
    ).select(
        F.monotonically_increasing_id().alias("_order"),
        "group_id",
        "sex",
        F.col("age_from").cast("int").alias("age_min"),
        F.col("age_to").cast("int").alias("age_max"),
    )
    return first_per_key(valid, ["group_id"], order="_order").drop("_order")


def filter_demographics(
    groups: DataFrame,
    older_than: int | None = None,
    younger_than: int | None = None,
    sex: str | None = None,
) -> DataFrame:
    """Groups with ``age_min > older_than``, ``age_max < younger_than`` and the sex.

    Each limit applies only when given (0 is a real limit); they combine with AND and
    select whole bands.
    """
    cond = F.lit(True)
    if older_than is not None:
        cond = cond & (F.col("age_min") > F.lit(int(older_than)))
    if younger_than is not None:
        cond = cond & (F.col("age_max") < F.lit(int(younger_than)))
    if sex is not None:
        cond = cond & (F.col("sex") == F.lit(sex))
    return groups.where(cond)


# ---------------------------------------------------------------- population


def unpivot_population(population_wide: DataFrame, sexes: Sequence[str] = SEXES) -> DataFrame:
    """Twelve rows per wide line: (line_no, district_id, group_id, population).

    Every line yields its twelve cells, repeated or unknown districts included; nulls
    stay null. Women's counts come from the ``w`` columns.
    """
    mapping = population_columns(sexes)
    renamed = population_wide.select(
        "line_no",
        F.col("district_code").cast("int").alias("district_id"),
        *[F.col(src).cast("int").alias(group) for src, group in mapping],
    )
    return renamed.unpivot(
        ["line_no", "district_id"], [group for _, group in mapping], "group_id", "population"
    )


def population_winners(population_wide: DataFrame, districts: DataFrame) -> DataFrame:
    """The population line that wins each stored district: the lowest such line."""
    lines = population_wide.select(
        "line_no", F.col("district_code").cast("int").alias("district_id")
    ).where(F.col("district_id").isNotNull())
    known = lines.join(districts.select("district_id"), "district_id", "left_semi")
    return known.groupBy("district_id").agg(F.min("line_no").alias("line_no"))


def load_population(population_wide: DataFrame, districts: DataFrame, groups: DataFrame) -> DataFrame:
    """One head count per stored district and group, taken from the district's first line.

    A line naming a district absent from the geography is rejected whole, and a later
    repeated line of a district loses all twelve cells. Null counts stay null.
    """
    cells = unpivot_population(population_wide)
    winners = population_winners(population_wide, districts)
    kept = cells.join(winners, ["district_id", "line_no"], "left_semi")
    kept = kept.join(groups.select("group_id"), "group_id", "left_semi")
    return kept.select("district_id", "group_id", "population")


def total_population(population: DataFrame) -> DataFrame:
    """Population per district over all groups (nulls ignored)."""
    return population.groupBy("district_id").agg(
        F.sum("population").cast("bigint").alias("total_population")
    )


def target_population(population: DataFrame, selected_groups: DataFrame) -> DataFrame:
    """Population per district over the selected groups; districts without such rows are absent."""
    rows = population.join(selected_groups.select("group_id"), "group_id", "left_semi")
    return rows.groupBy("district_id").agg(
        F.sum("population").cast("bigint").alias("target_population")
    )


def population_share(population: DataFrame) -> DataFrame:
    """Each group's share of the whole population, as a double (shares sum to 1; null if it is 0)."""
    per_group = population.groupBy("group_id").agg(F.sum("population").alias("_n"))
    # At most one row per group, so the grand total over this tiny frame is cheap.
    grand = F.sum("_n").over(Window.partitionBy())
    return per_group.select(
        "group_id", F.try_divide(F.col("_n").cast("double"), grand.cast("double")).alias("population_share")
    )


# ---------------------------------------------------------------- quarantine


def _duplicate_losers(candidates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Candidate lines beaten by a lower line of the same key that has other values."""
    winners = first_per_key(candidates, keys)
    w = winners.select(*keys, *[F.col(c).alias(f"_w_{c}") for c in ["line_no", *values]])
    joined = candidates.join(w, keys, "inner")
    same = null_safe_equal([F.col(c) for c in values], [F.col(f"_w_{c}") for c in values])
    return joined.where((F.col("line_no") != F.col("_w_line_no")) & ~same).select("line_no")


def _rejects(table: str, source: str, lines: DataFrame, reason: Column) -> DataFrame:
    return lines.select(
        F.lit(table).alias("table_name"),
        F.lit(source).alias("source"),
        "line_no",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def dimension_rejects(
    postal: DataFrame,
    population_wide: DataFrame,
    states: DataFrame,
    districts: DataFrame,
) -> DataFrame:
    """Every reference-file line whose value a dimension table did not take, with why.

    Reasons, first applying: ``bad_value`` (null or non-integer key, over-long code or
    name), ``unknown_parent`` (refers to a state or district that is not stored) and
    ``duplicate_key`` (valid, but a lower line with the same key and other values wins).
    A line equal to the winner in every value is not a reject.
    """
    src = "postal_codes"
    state_ids = states.select(F.col("state_code").alias("_known_state"))
    district_ids = districts.select(F.col("district_id").alias("_known_district"))

    # states
    state_lines = postal.select("line_no", "state_code", F.col("state").alias("state_name"))
    state_checked = postal.select("line_no", _state_value_ok().alias("ok"))
    state_dupes = _duplicate_losers(
        state_lines.where(_state_value_ok("state_name")), ["state_code"], ["state_name"]
    ).select("line_no", F.lit(True).alias("dup"))
    states_rej = _rejects(
        "states", src,
        state_checked.join(state_dupes, "line_no", "left"),
        first_reason((F.col("ok"), REASON_BAD_VALUE), (F.col("dup").isNull(), REASON_DUPLICATE_KEY)),
    )

    # districts
    d_lines = postal.select(
        "line_no",
        int_text("community_code").alias("district_id"),
        "state_code",
        F.col("community").alias("district_name"),
    ).join(state_ids, F.col("state_code") == F.col("_known_state"), "left")
    d_value_ok = (
        F.col("district_id").isNotNull()
        & text_fits("state_code", STATE_CODE_WIDTH)
        & text_fits("district_name", NAME_WIDTH)
    )
    d_parent_ok = F.col("state_code").isNull() | F.col("_known_state").isNotNull()
    d_valid = d_lines.where(d_value_ok & d_parent_ok).select("line_no", "district_id", "state_code", "district_name")
    d_dupes = _duplicate_losers(d_valid, ["district_id"], ["state_code", "district_name"]).select(
        "line_no", F.lit(True).alias("dup")
    )
    districts_rej = _rejects(
        "districts", src,
        d_lines.join(d_dupes, "line_no", "left"),
        first_reason(
            (d_value_ok, REASON_BAD_VALUE),
            (d_parent_ok, REASON_UNKNOWN_PARENT),
            (F.col("dup").isNull(), REASON_DUPLICATE_KEY),
        ),
    )

    # postal areas: the value is the key, so copies never disagree
    postal_rej = _rejects(
        "postal_areas", src, postal.select("line_no", "zipcode"),
        first_reason((int_text("zipcode").isNotNull(), REASON_BAD_VALUE)),
    )

    # district-postal links
    link_lines = postal.select(
        "line_no",
        int_text("community_code").alias("district_id"),
        int_text("zipcode").alias("postal_code"),
    ).join(district_ids, F.col("district_id") == F.col("_known_district"), "left")
    links_rej = _rejects(
        "district_postal", src, link_lines,
        first_reason(
            (F.col("district_id").isNotNull() & F.col("postal_code").isNotNull(), REASON_BAD_VALUE),
            (F.col("_known_district").isNotNull(), REASON_UNKNOWN_PARENT),
        ),
    )

    # population lines, judged whole
    cell_names = [c for c, _ in population_columns()]
    p_lines = population_wide.select(
        "line_no", F.col("district_code").cast("int").alias("district_id"), *cell_names
    ).join(district_ids, F.col("district_id") == F.col("_known_district"), "left")
    p_value_ok = F.col("district_id").isNotNull()
    p_parent_ok = F.col("_known_district").isNotNull()
    p_valid = p_lines.where(p_value_ok & p_parent_ok).select("line_no", "district_id", *cell_names)
    p_dupes = _duplicate_losers(p_valid, ["district_id"], cell_names).select(
        "line_no", F.lit(True).alias("dup")
    )
    population_rej = _rejects(
        "population", "population_wide",
        p_lines.join(p_dupes, "line_no", "left"),
        first_reason(
            (p_value_ok, REASON_BAD_VALUE),
            (p_parent_ok, REASON_UNKNOWN_PARENT),
            (F.col("dup").isNull(), REASON_DUPLICATE_KEY),
        ),
    )

    return (
        states_rej.unionByName(districts_rej)
        .unionByName(postal_rej)
        .unionByName(links_rej)
        .unionByName(population_rej)
    )
