"""DuckDB SQL that states what the models and queries return.

Each model and query has a .sql file beside the Python code that computes it,
written against the raw tables by name (raw_orders, raw_order_items, ...,
product_category_translation).  `reference_sql(name)` prefixes the models it
may depend on as common table expressions, so the result is one statement
that any SQL engine with DuckDB's dialect runs over the raw tables.  The tests
compare each Spark query with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Models in dependency order, with the folder holding each one's SQL.
MODELS = (
    ("operators", "clean_raw_orders"), ("operators", "clean_raw_order_items"),
    ("operators", "clean_raw_order_payments"), ("operators", "clean_raw_order_reviews"),
    ("operators", "clean_raw_customers"), ("operators", "clean_raw_products"),
    ("operators", "clean_raw_sellers"),
    ("plans", "brz_orders"), ("plans", "brz_customers"), ("plans", "brz_products"),
    ("plans", "brz_sellers"), ("plans", "brz_order_items"), ("plans", "brz_order_payments"),
    ("plans", "brz_order_reviews"),
    ("plans", "order_item_rollup"), ("plans", "order_payment_rollup"), ("plans", "order_review_rollup"),
    ("plans", "delivery_metrics"), ("plans", "slv_orders_enriched"), ("plans", "slv_products_translated"),
    ("plans", "gld_fact_orders"), ("plans", "gld_dim_customers"), ("plans", "gld_dim_products"),
    ("plans", "gld_dim_sellers"), ("plans", "gld_dim_date"), ("plans", "measures_overall"),
)
_FOLDER = dict((name, folder) for folder, name in MODELS)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def sql_file(name: str, folder: str | None = None) -> str:
    """The SQL text of model or query `name` (comment lines removed)."""
    path = _HERE / (folder or _FOLDER.get(name, "plans")) / f"{name}.sql"
    return _strip_comments((path if path.exists() else _HERE / "operators" / path.name).read_text())


def available() -> list[str]:
    """Names of every model and query with SQL."""
    return sorted({p.stem for d in ("operators", "plans") for p in (_HERE / d).glob("*.sql")})


def reference_sql(name: str) -> str:
    """One DuckDB statement computing `name` from the raw tables."""
    ctes = []
    for _, model in MODELS:
        if model == name:
            break
        ctes.append(f"{model} AS (\n{sql_file(model)}\n)")
    body = sql_file(name)
    if body[:5].upper() == "WITH ":
        ctes.append(body[5:])
        return "WITH " + ",\n".join(ctes)
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body
