"""Client entity resolution and active client estimates."""

from pyspark.sql import DataFrame

from cashloom.functions.dates import month_start, year_month
from cashloom.functions.expressions import named
from cashloom.operators.frames import join_lookup, union_by_name
from cashloom.operators.graphs import connected_components
from cashloom.session import materialize
from cashloom.settings import COMPANY_KEYS

# 2^15 registers give a standard error of about 0.6%. Low-cardinality estimates are nearly exact.
SKETCH_PRECISION = 15


def resolve_client_identities(*tables: DataFrame) -> DataFrame:
    """Group each company's client ids into connected components linked by shared names.

    Name matching ignores case and surrounding spaces. Each id is linked only to the smallest id
    for each of its names, which yields the same components as linking all pairs.
    """
    normalized_name = "nullif(lower(trim(cliente_nome)), '')"
    records = union_by_name(
        *(df.select("empresa_id", "cliente_id", "cliente_nome") for df in tables)
    )
    aliases = materialize(
        records.where("cliente_id IS NOT NULL")
        .selectExpr("empresa_id", "cliente_id AS node", f"{normalized_name} AS name")
        .distinct()
    )

    named_aliases = aliases.where("name IS NOT NULL")
    min_ids = named_aliases.groupBy("empresa_id", "name").agg(
        *named(lower="min(node)", ids="count(*)")
    )
    edges = join_lookup(
        named_aliases, min_ids.where("ids > 1"), ["empresa_id", "name"], "inner"
    )
    components = connected_components(
        edges.where("node <> lower").select("empresa_id", "node", "lower"), COMPANY_KEYS
    )

    sizes = components.groupBy("empresa_id", *named(group_id="lower")).agg(
        *named(others="count(*)")
    )
    clients = (
        aliases.select("empresa_id", "node")
        .distinct()
        .join(components, ["empresa_id", "node"], "left")
        .selectExpr(
            "empresa_id", "node AS cliente_id", "coalesce(lower, node) AS group_id"
        )
    )
    return join_lookup(clients, sizes, ["empresa_id", "group_id"]).selectExpr(
        "empresa_id", "cliente_id", "group_id", "1 + coalesce(others, 0) AS group_size"
    )


def estimate_active_clients(sales: DataFrame) -> DataFrame:
    """Estimate distinct clients by month, year and all time, per company and overall.

    Sales are scanned once to build a HyperLogLog sketch per company and month. All rollups are
    computed by merging those sketches.
    """
    sketch = f"hll_sketch_agg(xxhash64(empresa_id, cliente_nome), {SKETCH_PRECISION})"
    periods = (
        f"array({year_month('month_start')}, date_format(month_start, 'yyyy'), 'all')"
    )
    return (
        sales.where("data IS NOT NULL AND cliente_nome IS NOT NULL")
        .groupBy("empresa_id", *named(month_start=month_start("data")))
        .agg(*named(sketch=sketch))
        .selectExpr("*", f"explode({periods}) AS period")
        .selectExpr("*", "explode(array(CAST(empresa_id AS STRING), 'all')) AS scope")
        .groupBy("scope", "period")
        .agg(*named(active_clients="hll_sketch_estimate(hll_union_agg(sketch))"))
    )
