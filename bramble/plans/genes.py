"""Gene interaction graph reports (``genes``, ``interactions``).

Interactions ``id -> ref_id`` are directed edges; only edges whose two ends
are known genes take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.functions.numeric import significant
from bramble.operators import graph as g
from bramble.operators.topk import top_k
from bramble.sources.tables import read_table


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    genes = read_table(spark, tables_dir, "genes")
    edges = read_table(spark, tables_dir, "interactions").select(
        F.col("id").alias("src"), F.col("ref_id").alias("dst")
    )
    return genes, edges


def gene_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components, edges taken as undirected."""
    genes, edges = _graph(spark, tables_dir)
    return g.connected_components(genes, edges)


def components_in_size_band(spark: SparkSession, tables_dir: str, lo: int = 5, hi: int = 8) -> DataFrame:
    """Members of components of ``lo`` to ``hi`` genes, with their symbols."""
    genes, edges = _graph(spark, tables_dir)
    members = g.components_by_size(g.connected_components(genes, edges), lo, hi)
    return members.join(genes, "id").select("component", "id", "symbol", "size")


def gene_component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many components there are of each size: the graph's overview."""
    sizes = gene_components(spark, tables_dir).groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("n_components"))


def gene_out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    genes, edges = _graph(spark, tables_dir)
    return g.out_degree(g.known_edges(genes, edges))


def sink_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    genes, edges = _graph(spark, tables_dir)
    return g.sinks(genes, g.known_edges(genes, edges)).select("id", "symbol")


def gene_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    genes, edges = _graph(spark, tables_dir)
    return g.pagerank(genes, g.known_edges(genes, edges))


def top_ranked_genes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-ranked genes; ranks equal to 12 significant digits by id."""
    genes, _ = _graph(spark, tables_dir)
    ranks = gene_pagerank(spark, tables_dir)
    top = top_k(ranks, [F.desc(significant("rank", 12)), F.asc("id")], k, rank_col="position")
    return top.join(genes, "id").select(F.col("position").cast("int"), "id", "symbol", "rank")


def gene_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tightly each gene's partners interact with each other."""
    return g.clustering(*_graph(spark, tables_dir))


def gene_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest routes from the best-connected gene to every other gene."""
    return g.shortest_paths(*_graph(spark, tables_dir))


def pagerank_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How PageRank ended: its number of rounds and the total change in the last one."""
    genes, edges = _graph(spark, tables_dir)
    _, rounds, change = g.pagerank_with_rounds(genes, g.known_edges(genes, edges))
    return spark.createDataFrame([(rounds, float(change))] if rounds else [], "rounds INT, total_change DOUBLE")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_KNOWN_EDGES_SQL = """
SELECT i.id AS src, i.ref_id AS dst FROM interactions i
WHERE i.id IN (SELECT id FROM genes) AND i.ref_id IN (SELECT id FROM genes)
"""

GENE_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({_KNOWN_EDGES_SQL}),
und AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
reach(id, c) AS (
  SELECT id, id FROM genes
  UNION
  SELECT und.b, reach.c FROM reach JOIN und ON reach.id = und.a
)
SELECT id, min(c) AS component FROM reach GROUP BY id
"""

COMPONENTS_IN_SIZE_BAND_SQL = f"""
WITH cc AS ({GENE_COMPONENTS_SQL}),
sz AS (SELECT component, count(*) AS size FROM cc GROUP BY component)
SELECT cc.component, cc.id, g.symbol, sz.size FROM cc JOIN sz USING (component) JOIN genes g USING (id)
WHERE sz.size BETWEEN 5 AND 8
"""

GENE_COMPONENT_SIZES_SQL = f"""
WITH cc AS ({GENE_COMPONENTS_SQL}), sz AS (SELECT component, count(*) AS size FROM cc GROUP BY component)
SELECT size, count(*) AS n_components FROM sz GROUP BY size
"""

GENE_OUT_DEGREE_SQL = f"""
WITH e AS ({_KNOWN_EDGES_SQL}) SELECT src AS id, count(*) AS out_degree FROM e GROUP BY src
"""

SINK_GENES_SQL = f"""
WITH e AS ({_KNOWN_EDGES_SQL}) SELECT id, symbol FROM genes WHERE id NOT IN (SELECT src FROM e)
"""

_NEIGHBOURS_SQL = f"""
SELECT DISTINCT a, b FROM (SELECT src AS a, dst AS b FROM ({_KNOWN_EDGES_SQL}) UNION ALL SELECT dst, src FROM ({_KNOWN_EDGES_SQL})) WHERE a <> b
"""

GENE_CLUSTERING_SQL = f"""
WITH n AS MATERIALIZED ({_NEIGHBOURS_SQL}),
d AS (SELECT a AS id, count(*) AS degree FROM n GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS triangles FROM n x JOIN n y ON y.a = x.b JOIN n z ON z.a = y.b AND z.b = x.a WHERE x.b < y.b GROUP BY x.a)
SELECT id, coalesce(degree, 0) AS degree, coalesce(triangles, 0) AS triangles,
       CASE WHEN degree > 1 THEN coalesce(triangles, 0) / (degree * (degree - 1) / 2) END AS clustering
FROM genes LEFT JOIN d USING (id) LEFT JOIN t USING (id)
"""

GENE_PATHS_SQL = f"""
WITH RECURSIVE n AS MATERIALIZED ({_NEIGHBOURS_SQL}),
s AS (SELECT id FROM genes LEFT JOIN (SELECT a AS id, count(*) AS c FROM n GROUP BY a) USING (id) ORDER BY coalesce(c, 0) DESC, id LIMIT 1),
walk(id, steps) AS (SELECT id, 0 FROM s UNION SELECT n.b, walk.steps + 1 FROM walk JOIN n ON n.a = walk.id WHERE walk.steps < 40),
r AS (SELECT id, min(steps) AS steps FROM walk GROUP BY id),
p AS (SELECT r.id, min(q.id) AS previous FROM r JOIN n ON n.a = r.id JOIN r q ON q.id = n.b AND q.steps = r.steps - 1 GROUP BY r.id)
SELECT id, steps, previous FROM genes LEFT JOIN r USING (id) LEFT JOIN p USING (id)
"""
