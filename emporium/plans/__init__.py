"""The warehouse models, layer by layer, and the jobs and queries over them.

bronze         typed, key-filtered copies of the cleaned raw tables
silver         per-order rollups joined onto orders; translated products
gold           the star schema: order-item fact and four dimensions
warehouse      the models of one raw layer, built lazily by name
build          full rebuild: seed, views, stored gold tables, row report
incremental    merge newly arrived order files into the stored fact
analyses       business questions over gold
approximate    sketch-based distinct counts and quantiles
measures       dashboard measures, evaluated under grouping and slicers
dashboards     the tables behind each dashboard visual
quality_suite  the 51-check data-quality report

Each model or query with an exact answer has a DuckDB statement of the same
name beside these modules (<name>.sql), composed by emporium.reference_sql.
"""
