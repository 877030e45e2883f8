"""DataFrame transformations that clean a raw purchase export.

The two profiles apply the same operators in different orders.

``CLASSIC`` reproduces the legacy results, including known defects: prices lose their sign, every
line gets its purchase's most frequent seller, missing fees are imputed with one global value,
totals are computed before negative amounts are clamped to zero, and missing text becomes "nan".

``CORRECTED`` preserves signs and existing sellers, merges product names case-insensitively, repairs
brands before detecting price outliers, imputes fees by city first, uses proper defaults, and
computes totals last so they are consistent with their rows.

In both profiles, duplicates and lines dropped by a later step still contribute to earlier
statistics. Step order therefore affects the result, and filters must not be moved earlier.

Seller modes are computed early but applied last. They are the only lookup that grows with the
line count, and joining them last lets the join share a shuffle with deduplication.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from ledgerwash import purchases
from ledgerwash.functions.columns import all_not_null, first_matching_label, quoted
from ledgerwash.functions.dates import ISO_LAYOUT
from ledgerwash.functions.numbers import (
    clamp_min,
    line_total,
    parse_money_signed,
    round_money,
)
from ledgerwash.functions.text import strip_special, title_case
from ledgerwash.operators import outliers
from ledgerwash.operators.canonical import (
    canonical_names,
    replace_names,
    build_vocabulary,
)
from ledgerwash.operators.columns import (
    apply_to,
    coerce_numeric,
    require_columns,
    union_all,
)
from ledgerwash.operators.dependencies import find_conflicting_modes, repair_dependency
from ledgerwash.operators.duplicates import (
    drop_duplicates,
    later_copies,
    split_duplicate_candidates,
)
from ledgerwash.operators.lookup import join_lookup
from ledgerwash.operators.missing import (
    fill_defaults,
    impute_mean_median,
    mean_median_fills,
)
from ledgerwash.operators.modes import (
    GroupModes,
    fill_with_mode,
    group_mode,
    compute_group_modes,
    with_mode,
)
from ledgerwash.overlap import run_concurrently
from ledgerwash.plans.standardize import product_name, standardize
from ledgerwash.purchases import (
    PRICE_GROUP_KEYS,
    PRODUCT_SIMILARITY_THRESHOLD,
    PURCHASE_ID,
)
from ledgerwash.scratch import Stored, checkpoint, stage, materialize
from ledgerwash.settings import BROADCAST_BYTES

_PRICE_REASONS = {
    "no_product_or_brand": outliers.NO_GROUP,
    "no_price": outliers.NO_PRICE,
    "price_outlier": outliers.OUTLIER,
}

_LEARNED_FROM = (
    PURCHASE_ID,
    "produto",
    "marca",
    "valor",
    "quantidade",
    "frete",
    "vendedor",
)

# Blocking keys for deduplication: few non-duplicates share them, and resolving sellers keeps them.
_TELLING = (PURCHASE_ID, "produto", "total")


class Profile(StrEnum):
    """The set of cleaning rules to apply."""

    CLASSIC = "classic"
    CORRECTED = "corrected"


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned and rejected lines of an export.

    ``unsettled`` holds the cleaned lines before ``sellers`` is applied, and ``rejected`` holds the
    rejection reason for each line not in ``kept``. Both are keyed by the ``order`` column.
    """

    unsettled: DataFrame
    sellers: GroupModes
    rejected: DataFrame
    order: str

    @cached_property
    def kept(self) -> DataFrame:
        """The cleaned lines, including duplicates."""
        return self._sold(self.unsettled)

    def clean_rows(self) -> DataFrame:
        """Return the cleaned, deduplicated lines."""
        deduplicated_df = self.sellers.apply_distinct(self.unsettled.drop(self.order))
        return deduplicated_df.where(isnotnull("vendedor"))

    def traced_rows(self) -> DataFrame:
        """Return the cleaned, deduplicated lines with the ``order`` of their first occurrence."""
        candidates_df, unique_df = self._suspects_and_singles
        return self._sold(unique_df).unionByName(
            drop_duplicates(candidates_df, self.order)
        )

    def dropped_lines(self) -> DataFrame:
        """Return each dropped line's ``order``, reason and, for duplicates, duplicate_of."""
        candidates_df, _ = self._suspects_and_singles
        duplicates_df = later_copies(candidates_df, self.order).select(
            self.order, "duplicate_of"
        )
        return union_all(
            [self.rejected, duplicates_df.withColumn("reason", lit("duplicate"))]
        )

    @cached_property
    def _suspects_and_singles(self) -> tuple[DataFrame, DataFrame]:
        """Duplicate candidates (sellers resolved) and known unique lines (sellers unresolved)."""
        candidates_df, unique_df = split_duplicate_candidates(self.unsettled, _TELLING)
        return stage(self._sold(candidates_df)), unique_df

    def _sold(self, lines: DataFrame) -> DataFrame:
        return self.sellers.apply(lines, self.order).where(isnotnull("vendedor"))


@dataclass(frozen=True)
class CleaningModel:
    """Lookups and statistics fitted on an export by the classic profile, reusable on other lines.

    ``names`` maps each product name to its title-cased canonical name. ``prices`` holds the median
    and quartiles per product and brand, ``fills`` the fill value for missing fees, and ``brands``
    each product's most frequent brand in the mode column.
    """

    names: Stored
    prices: Stored
    fills: Mapping[str, float]
    brands: Stored


def clean(
    raw: DataFrame,
    profile: Profile | str = Profile.CLASSIC,
    order: str = "line_id",
    threshold: int = PRODUCT_SIMILARITY_THRESHOLD,
    date_layouts: Sequence[str] = (ISO_LAYOUT,),
) -> CleaningResult:
    """Clean raw purchase lines. ``order`` is a unique column that gives their order in the file.

    Steps for missing optional columns are skipped, and unknown columns are trimmed and passed
    through. Dates are parsed with the first matching format in ``date_layouts``.
    Raises ``InputError`` if a required column is missing.
    """
    require_columns(raw, [order, *purchases.REQUIRED_COLUMNS])
    if Profile(profile) is Profile.CLASSIC:
        return _clean_classic(
            _standardize_classic(raw, date_layouts), order, threshold
        )[0]
    lines = standardize(_drop_raw_total(raw), parse_money_signed, date_layouts)
    return _clean_corrected(lines, order, threshold)


def clean_versions(
    raw: DataFrame,
    version_columns: Sequence[str],
    order: str = "line_id",
    threshold: int = PRODUCT_SIMILARITY_THRESHOLD,
) -> list[CleaningResult]:
    """Clean several versions of an export with the classic profile, each with its own statistics.

    ``version_columns`` names boolean columns that flag the lines in each version. Shared lines are
    standardized only once, and scanned once each for names, prices and fees.
    """
    require_columns(raw, [order, *version_columns, *purchases.REQUIRED_COLUMNS])
    staged_df = stage(_standardize_classic(raw))
    names, prices, fills = _fit_by_version(staged_df, version_columns, order, threshold)

    def clean_version(index: int, version_column: str) -> CleaningResult:
        def filter_to_version(table: Stored) -> Stored:
            return materialize(
                table.frame.where(col("_version") == index).drop("_version")
            )

        lines = staged_df.where(quoted(version_column)).drop(*version_columns)
        fitted = {
            "names": filter_to_version(names),
            "prices": filter_to_version(prices),
            "fills": fills[index],
        }
        return _clean_classic(lines, order, threshold, is_staged=True, **fitted)[0]

    tasks = (partial(clean_version, *args) for args in enumerate(version_columns))
    return run_concurrently(raw.sparkSession, *tasks)


def clean_by_both_profiles(
    raw: DataFrame,
    order: str = "line_id",
    threshold: int = PRODUCT_SIMILARITY_THRESHOLD,
) -> dict[Profile, CleaningResult]:
    """Return the ``clean`` result for each profile, running the shared standardization once.

    Only products and prices are parsed differently, so the staged lines hold both forms of each.
    """
    require_columns(raw, [order, *purchases.REQUIRED_COLUMNS])
    product = title_case(strip_special(col("produto")))
    extended_df = raw.withColumns({"_produto": product, "_valor": col("valor")})
    staged_df = stage(
        _standardize_classic(
            coerce_numeric(extended_df, ["_valor"], parse_money_signed)
        )
    )
    corrected_input_df = staged_df.withColumns(
        {"produto": col("_produto"), "valor": col("_valor")}
    )
    (classic, _), corrected = run_concurrently(
        raw.sparkSession,
        partial(
            _clean_classic,
            staged_df.drop("_produto", "_valor"),
            order,
            threshold,
            is_staged=True,
        ),
        partial(
            _clean_corrected,
            corrected_input_df.drop("_produto", "_valor"),
            order,
            threshold,
            is_staged=True,
        ),
    )
    return {Profile.CLASSIC: classic, Profile.CORRECTED: corrected}


def fit_cleaning_model(
    raw: DataFrame,
    order: str = "line_id",
    threshold: int = PRODUCT_SIMILARITY_THRESHOLD,
) -> CleaningModel:
    """Fit the classic profile's name mapping and statistics on raw purchase lines."""
    require_columns(raw, [order, *purchases.REQUIRED_COLUMNS])
    return _clean_classic(
        _standardize_classic(raw.select(order, *_LEARNED_FROM)), order, threshold
    )[1]


def apply_cleaning_model(lines: DataFrame, model: CleaningModel) -> DataFrame:
    """Apply the row-level classic rules to standardized lines with canonical product names.

    Seller resolution and deduplication depend on other lines and are skipped. No lines are dropped;
    the added is_usable column flags the valid ones. A product and brand with no price history has
    no outlier fences, and a product with no expected brand keeps its existing one.
    """
    flagged_df = outliers.impute_and_flag_prices(
        lines, PRICE_GROUP_KEYS, "valor", "_fault", model.prices
    )
    lines = _compute_classic_amounts(flagged_df, model.fills)
    passes_price_check = isnull("_fault") | (col("_fault") == outliers.NO_PRICE)
    is_usable = passes_price_check & all_not_null(purchases.REQUIRED_AMOUNTS)
    validated_df = lines.withColumn("is_usable", is_usable).drop("_fault")
    return _finalize_classic(with_mode(validated_df, model.brands, ["produto"]))


def with_total(lines: DataFrame) -> DataFrame:
    """Overwrite the total with price times quantity plus fee."""
    return lines.withColumn(
        "total", line_total(*map(col, ("valor", "quantidade", "frete")))
    )


def _drop_raw_total(raw: DataFrame) -> DataFrame:
    """Null out the raw total to avoid parsing and staging it, since both profiles recompute it."""
    return apply_to(raw, lambda _: lit(None).cast("double"), ["total"])


def _standardize_classic(
    raw: DataFrame, date_layouts: Sequence[str] = (ISO_LAYOUT,)
) -> DataFrame:
    # Product names are merged in their original case; only the canonical names are title-cased.
    return standardize(
        _drop_raw_total(raw), date_layouts=date_layouts, produto=product_name
    )


def _fit_by_version(
    staged_df: DataFrame, version_columns: Sequence[str], order: str, threshold: int
) -> tuple[Stored, Stored, list[dict[str, float]]]:
    """Fit classic name mappings and price statistics keyed by _version, plus per-version fills.

    The version is used as a blocking key, so all versions are fitted in the same jobs. Sellers are
    excluded: their lookup grows with the line count and would exceed the broadcast limit sooner.
    """
    block_keys = ["_version"]
    group_keys = ["_version", *PRICE_GROUP_KEYS]
    version_flags = posexplode(array(*map(quoted, version_columns))).alias(
        "_version", "_has_line"
    )
    lines = staged_df.select(
        order, *PRICE_GROUP_KEYS, "valor", "frete", version_flags
    ).where("_has_line")
    names = _build_product_mapping(lines, order, threshold, Profile.CLASSIC, block_keys)
    lines = replace_names(lines, "produto", names, block_keys, order)
    prices = outliers.compute_price_statistics(lines, group_keys, "valor")
    flagged_df = outliers.impute_and_flag_prices(
        lines, group_keys, "valor", "_fault", prices, order
    )
    lines, _ = _split_by_price(flagged_df, keep_ungrouped=False)
    fee_columns = {
        f"_{n}": when(col("_version") == n, col("frete"))
        for n in range(len(version_columns))
    }
    fills = mean_median_fills(lines.withColumns(fee_columns), list(fee_columns))
    return (
        names,
        prices,
        [{"frete": fills[name]} if name in fills else {} for name in fee_columns],
    )


def _clean_classic(
    lines: DataFrame,
    order: str,
    threshold: int,
    is_staged: bool = False,
    names: Stored | None = None,
    prices: Stored | None = None,
    fills: Mapping[str, float] | None = None,
) -> tuple[CleaningResult, CleaningModel]:
    """Clean standardized lines, reusing ``names``, ``prices`` and ``fills`` if provided."""
    staged_df, names, sellers = _stage_and_fit_names(
        lines, order, threshold, Profile.CLASSIC, is_staged, names
    )
    lines = replace_names(staged_df, "produto", names, row_id=order)
    prices = prices or outliers.compute_price_statistics(
        lines, PRICE_GROUP_KEYS, "valor"
    )
    flagged_df = outliers.impute_and_flag_prices(
        lines, PRICE_GROUP_KEYS, "valor", "_fault", prices, order
    )
    lines, price_rejects_df = _split_by_price(flagged_df, keep_ungrouped=False)
    if fills is None:
        fills = mean_median_fills(lines, ["frete"])
    lines = _compute_classic_amounts(lines, fills)
    complete_df, incomplete_df = _require_seller_and_amounts(
        sellers.apply(lines, order)
    )
    brands = materialize(
        group_mode(complete_df, ["produto"], "marca").select("produto", "mode")
    )
    model = CleaningModel(names, prices, fills, brands)
    if _needs_multiple_shuffles(names, prices, brands):
        with_brand_df = _apply_model_single_join(staged_df, model, order)
    else:
        with_brand_df = with_mode(lines, brands, ["produto"])
    return (
        _outcome(
            _finalize_classic(with_brand_df),
            sellers,
            [price_rejects_df, incomplete_df],
            order,
        ),
        model,
    )


def _needs_multiple_shuffles(*lookups: Stored) -> bool:
    return (
        sum(
            lookup.size > BROADCAST_BYTES.of(lookup.frame.sparkSession)
            for lookup in lookups
        )
        > 1
    )


def _apply_model_single_join(
    staged_df: DataFrame, model: CleaningModel, order: str
) -> DataFrame:
    """Return validly priced lines with amounts and _mode, for a catalog too large to broadcast.

    The name, price and brand lookups are combined first, so the lines are joined only once.
    """
    raw_keys_df = (
        staged_df.select(*PRICE_GROUP_KEYS)
        .distinct()
        .withColumn("_spelling", col("produto"))
    )
    canonical_df = replace_names(checkpoint(raw_keys_df), "produto", model.names)
    with_prices_df = join_lookup(canonical_df, model.prices, PRICE_GROUP_KEYS, "inner")
    catalog_df = with_mode(with_prices_df, model.brands, ["produto"]).withColumnRenamed(
        "produto", "_product"
    )
    lookup = materialize(catalog_df.withColumnRenamed("_spelling", "produto"))
    extra_columns = ["_product", "_mode"]
    lines = outliers.impute_and_flag_prices(
        staged_df, PRICE_GROUP_KEYS, "valor", "_fault", lookup, order, extra_columns
    )
    valid_df = lines.where(isnull("_fault")).withColumn("produto", col("_product"))
    return _compute_classic_amounts(valid_df.drop("_fault", "_product"), model.fills)


def _compute_classic_amounts(lines: DataFrame, fills: Mapping[str, float]) -> DataFrame:
    return apply_to(with_total(fill_defaults(lines, fills)), round_money, ["frete"])


def _finalize_classic(with_brand_df: DataFrame) -> DataFrame:
    """Fill missing text, clamp amounts and apply each product's most frequent brand from _mode."""
    lines = fill_defaults(
        with_brand_df,
        dict.fromkeys(purchases.NON_NULL_TEXT_COLUMNS, purchases.NULL_TEXT),
    )
    lines = apply_to(lines, clamp_min, ["valor", "quantidade", "frete"])
    return lines.withColumn("marca", coalesce("_mode", "marca")).drop("_mode")


def _clean_corrected(
    lines: DataFrame, order: str, threshold: int, is_staged: bool = False
) -> CleaningResult:
    staged_df, names, sellers = _stage_and_fit_names(
        lines, order, threshold, Profile.CORRECTED, is_staged
    )
    lines = replace_names(staged_df, "produto", names, row_id=order)
    brands = find_conflicting_modes(lines, "produto", "marca")
    lines = repair_dependency(lines, "produto", "marca", disputed=brands)
    prices = outliers.compute_price_statistics(lines, PRICE_GROUP_KEYS, "valor")
    if _needs_multiple_shuffles(names, brands, prices):
        flagged_df = _repair_and_flag_single_join(
            staged_df, names, brands, prices, order
        )
    else:
        flagged_df = outliers.impute_and_flag_prices(
            lines, PRICE_GROUP_KEYS, "valor", "_fault", prices, order
        )
    lines, price_rejects_df = _split_by_price(flagged_df, keep_ungrouped=True)
    lines = fill_with_mode(lines, ["cidade"], "frete", order)
    lines = impute_mean_median(lines, ["valor", "frete"])
    lines = apply_to(lines, round_money, ["valor", "frete"])
    lines = with_total(apply_to(lines, clamp_min, ["valor", "quantidade", "frete"]))
    _, incomplete_df = _require_seller_and_amounts(sellers.apply(lines, order))
    lines = fill_defaults(lines, purchases.DEFAULTS)
    return _outcome(lines, sellers, [price_rejects_df, incomplete_df], order)


def _repair_and_flag_single_join(
    staged_df: DataFrame, names: Stored, brands: Stored, prices: Stored, order: str
) -> DataFrame:
    """Canonicalize names, repair brands and flag prices for all lines in a single join.

    The lookups are applied to the distinct raw product and brand pairs. The join key is a struct,
    whose null fields compare equal, so a line without a brand still gets its canonical name.
    """
    keyed_df = staged_df.withColumn(
        "_spelling", when(isnotnull("produto"), struct(*PRICE_GROUP_KEYS))
    )
    raw_keys_df = checkpoint(keyed_df.select("_spelling").dropna().distinct())
    canonical_df = replace_names(
        raw_keys_df.select("_spelling", "_spelling.*"), "produto", names
    )
    repaired_df = repair_dependency(canonical_df, "produto", "marca", disputed=brands)
    aliases = {name: f"_{name}" for name in PRICE_GROUP_KEYS}
    lookup = materialize(
        join_lookup(repaired_df, prices, PRICE_GROUP_KEYS).withColumnsRenamed(aliases)
    )
    extra_columns = list(aliases.values())
    error_code = when(all_not_null(PRICE_GROUP_KEYS), col("_fault")).otherwise(
        outliers.NO_GROUP
    )
    return (
        outliers.impute_and_flag_prices(
            keyed_df, ["_spelling"], "valor", "_fault", lookup, order, extra_columns
        )
        .withColumn("_fault", error_code)
        .withColumns({name: coalesce(alias, name) for name, alias in aliases.items()})
        .drop("_spelling", *extra_columns)
    )


def _outcome(
    lines: DataFrame, sellers: GroupModes, rejected_dfs: list[DataFrame], order: str
) -> CleaningResult:
    reasons_df = union_all(
        df.select(order, col("_reason").alias("reason")) for df in rejected_dfs
    )
    return CleaningResult(
        lines.where(all_not_null(purchases.REQUIRED_AMOUNTS)),
        sellers,
        reasons_df,
        order,
    )


def _stage_and_fit_names(
    lines: DataFrame,
    order: str,
    threshold: int,
    profile: Profile,
    is_staged: bool,
    known: Stored | None = None,
) -> tuple[DataFrame, Stored, GroupModes]:
    """Return the staged lines, the canonical product name mapping and the seller modes.

    Staging materializes the text processing, so each later statistic only reads a few columns.
    """
    is_classic = profile is Profile.CLASSIC

    def get_product_mapping() -> Stored:
        return known or _build_product_mapping(lines, order, threshold, profile)

    def stage_and_fit_sellers() -> tuple[DataFrame, GroupModes]:
        staged_df = lines if is_staged else stage(lines)
        return staged_df, compute_group_modes(
            staged_df, [PURCHASE_ID], "vendedor", overwrite=is_classic
        )

    names, (staged_df, sellers) = run_concurrently(
        lines.sparkSession, get_product_mapping, stage_and_fit_sellers
    )
    return staged_df, names, sellers


def _build_product_mapping(
    lines: DataFrame,
    order: str,
    threshold: int,
    profile: Profile,
    block: Sequence[str] = (),
) -> Stored:
    mapping_df = canonical_names(
        build_vocabulary(lines, "produto", order, block), threshold, block
    )
    is_classic = profile is Profile.CLASSIC
    return materialize(
        apply_to(mapping_df, title_case, ["canonical"]) if is_classic else mapping_df
    )


def _split_by_price(
    flagged_df: DataFrame, keep_ungrouped: bool
) -> tuple[DataFrame, DataFrame]:
    rejection_rules = [
        (reason, col("_fault") == error_code)
        for reason, error_code in _PRICE_REASONS.items()
        if not (keep_ungrouped and error_code == outliers.NO_GROUP)
    ]
    valid_df, rejected_df = _split_valid_rejected(flagged_df, rejection_rules)
    return valid_df.drop("_fault"), rejected_df


def _require_seller_and_amounts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_amount_missing = ~all_not_null(purchases.REQUIRED_AMOUNTS)
    return _split_valid_rejected(
        lines, [("no_seller", isnull("vendedor")), ("no_amount", is_amount_missing)]
    )


def _split_valid_rejected(
    lines: DataFrame, rejection_rules: list[tuple[str, Column]]
) -> tuple[DataFrame, DataFrame]:
    """Split lines into valid and rejected, using the first matching rule as the reason."""
    flagged_df = lines.withColumn("_reason", first_matching_label(rejection_rules))
    is_valid = isnull("_reason")
    return flagged_df.where(is_valid).drop("_reason"), flagged_df.where(~is_valid)
