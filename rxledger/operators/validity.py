"""Which claims count: valid amounts, listed pharmacies, clean ids.

Listed means the claim's ``npi`` equals, as exact text, an ``npi`` of the pharmacy
directory; a null ``npi`` matches nothing. The directory does not grow with the
claims, so its distinct ids are broadcast after a size check and the claims are
never shuffled for this test; past the size bound the join shuffles on a salted key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions import is_invalid, is_valid, trim_white_space
from rxledger.operators.joins import join_salting_nulls
from rxledger.session import fits_broadcast


def listed_pharmacies(directory: DataFrame) -> DataFrame:
    """Distinct pharmacy ids of the directory (a null id, if any, gives one row)."""
    return directory.select("npi").distinct()


def chain_memberships(directory: DataFrame) -> DataFrame:
    """Distinct ``(chain, npi)`` pairs, compared as exact text."""
    return directory.select("chain", "npi").distinct()


def _join_listed(claims: DataFrame, directory: DataFrame, how: str, flag: str | None = None) -> DataFrame:
    """Join the directory's distinct non-null ids to the claims on ``npi``.

    Broadcast when a row count proves them small, as it is for any real directory;
    otherwise a shuffle join on a key that spreads null ``npi`` claims over all tasks
    and lets a busy pharmacy's partition be split.
    """
    ids = listed_pharmacies(directory).where(F.col("npi").isNotNull())
    if flag:
        ids = ids.withColumn(flag, F.lit(True))
    if fits_broadcast(ids):
        return claims.join(F.broadcast(ids), "npi", how)
    return join_salting_nulls(claims, ["npi"], ids.withColumnRenamed("npi", "_listed_npi"), ["_listed_npi"], how)


def known_pharmacy_claims(claims: DataFrame, directory: DataFrame) -> DataFrame:
    """Claims whose pharmacy is listed; each claim row at most once."""
    return _join_listed(claims, directory, "left_semi").select(*claims.columns)


def unlisted_pharmacy_claims(claims: DataFrame, directory: DataFrame) -> DataFrame:
    """Claims whose pharmacy is not listed, null ``npi`` included."""
    return _join_listed(claims, directory, "left_anti").select(*claims.columns)


def with_listed_flag(claims: DataFrame, directory: DataFrame, name: str = "listed") -> DataFrame:
    """Add a boolean column telling whether the claim's pharmacy is listed."""
    flagged = _join_listed(claims, directory, "left", flag=name)
    return flagged.select(*claims.columns, F.coalesce(F.col(name), F.lit(False)).alias(name))


def invalid_claims(claims: DataFrame) -> DataFrame:
    """Claims whose quantity or price is missing, NaN or negative."""
    return claims.where(is_invalid())


def valid_claims(claims: DataFrame) -> DataFrame:
    """Claims whose quantity and price are present, not NaN and not negative."""
    return claims.where(is_valid())


def counted_claims(claims: DataFrame, directory: DataFrame) -> DataFrame:
    """Valid claims of listed pharmacies: the population of the claim metrics."""
    return known_pharmacy_claims(valid_claims(claims), directory)


def claims_without_invalid_ids(claims: DataFrame) -> DataFrame:
    """Valid claims minus every claim sharing ``(source_file, id)`` with an invalid claim.

    A null id matches nothing, so a valid claim with a null id stays. The invalid
    keys are deduplicated before the anti join, which keeps that side small, and
    the join key is salted for rows with a null key (``rxledger.operators.joins``).
    """
    bad_keys = (
        invalid_claims(claims)
        .where(F.col("id").isNotNull())
        .select(F.col("source_file").alias("_bad_file"), F.col("id").alias("_bad_id"))
        .distinct()
    )
    valid = valid_claims(claims)
    return join_salting_nulls(valid, ["source_file", "id"], bad_keys, ["_bad_file", "_bad_id"], "left_anti").select(
        *claims.columns
    )


def standard_ndc(c: str) -> F.Column:
    """A drug code without outer white space, and without the hyphens of the form 5-4-2."""
    code = trim_white_space(c)
    return F.when(code.rlike("^[0-9]{5}-[0-9]{4}-[0-9]{2}$"), F.replace(code, F.lit("-"), F.lit(""))).otherwise(code)


def standard_npi(c: str) -> F.Column:
    """A pharmacy id without outer white space; one of fewer than 10 digits gets its leading zeros back."""
    code = trim_white_space(c)
    return F.when(code.rlike("^[0-9]{1,9}$"), F.lpad(code, 10, "0")).otherwise(code)


def standardized_claims(claims: DataFrame, directory: DataFrame) -> DataFrame:
    """All claims with repaired drug and pharmacy codes.

    ``repaired`` tells whether a code changed, and ``listed`` whether the directory, repaired in the
    same way, holds the pharmacy. A second repair changes nothing.
    """
    same = F.col("ndc").eqNullSafe(standard_ndc("ndc")) & F.col("npi").eqNullSafe(standard_npi("npi"))
    fixed = claims.withColumns({"repaired": ~same, "ndc": standard_ndc("ndc"), "npi": standard_npi("npi")})
    return with_listed_flag(fixed, directory.withColumn("npi", standard_npi("npi"))).select(*claims.columns, "repaired", "listed")
