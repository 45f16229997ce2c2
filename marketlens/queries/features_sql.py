"""DuckDB reference SQL for the feature queries."""

from marketlens.queries.inputs_sql import FEATURE_CTES, SIGNATURE_CTES

MONTHLY_STATISTICS = f"WITH {FEATURE_CTES} SELECT * FROM monthly"

FEATURE_MATRIX = f"WITH {FEATURE_CTES} SELECT ticker, source, feature_index, feature_name, raw_value FROM features"

FEATURE_SCALING_STATISTICS = f"""
    WITH {FEATURE_CTES}
    SELECT feature_index, feature_name, min(feature_mean) AS feature_mean, min(feature_std) AS feature_std,
           count(*) FILTER (is_filled) AS n_filled, count(*) FILTER (is_set) AS n_above
    FROM scaled GROUP BY ALL"""

SCALED_FEATURES = (
    f"WITH {FEATURE_CTES} SELECT ticker, source, feature_index, z_score FROM scaled"
)

BEHAVIOUR_BITS = f"WITH {FEATURE_CTES} SELECT *, n_bits > 0 AS is_indexed FROM bit_sets"

MINHASH_SIGNATURES = f"WITH {FEATURE_CTES}, {SIGNATURE_CTES} SELECT * FROM signatures"

FILLED_MONTH_REPORT = f"""
    WITH {FEATURE_CTES}
    SELECT ticker, source, count_if(statistic = 'mean' AND NOT is_filled)::INT AS n_months,
           count_if(statistic = 'mean' AND is_filled)::INT AS n_filled_months, count_if(is_set)::INT AS n_bits,
           count_if(is_set AND is_filled)::INT AS n_filled_bits, n_filled_bits / nullif(n_bits, 0) AS filled_share
    FROM scaled GROUP BY ticker, source"""
