"""The warehouse: written tables built from one folder of delivered inputs.

Each table is built by a DataFrame plan, written once as Parquet under the
warehouse root, and read back.  Reading the written files gives the planner
their real size, so small tables (dimensions, per-file and per-sample tables)
are broadcast into the large joins while anything over the broadcast
threshold falls back to a shuffle join; written tables also cut the lineage,
so a lost executor never forces a rebuild from the raw inputs.

Tables are immutable versions (``<root>/<table>/v<n>``).  ``publish`` writes a
new version and then repoints a catalog view at it in one metadata change, so
readers see either the whole old table or the whole new one; with
``keep_old`` the previous version stays readable as ``<table>_old``.

What the warehouse holds (tables, their versions, and the delivery behind every slice
of the association fact) is noted under its root after each change, so that later sessions
open it by its path alone: ``Warehouse.open(spark, root)``.
"""

from __future__ import annotations

import hashlib
import json
import os
import threading
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from qtlforge import schemas
from qtlforge.plans import dimensions as dims
from qtlforge.plans import expression as expr
from qtlforge.plans import qtl_load
from qtlforge.session import shared_dir
from qtlforge.sources.tables import file_marks, Inputs, Notes, remove_folder, table_path


def _view_sql(df: DataFrame, path: str) -> str:
    cols = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in df.schema.fields)
    return f"SELECT {cols} FROM parquet.`{path}`"


class Warehouse:
    """Lazily built warehouse over one folder of delivered tables.

    ``apply_fixes=False`` builds the sample-to-tissue map without the tissue
    fixes (the dimension itself always uses them), as a first load pass does.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None, root: str | None = None):
        self._start(spark, tables_dir, (root or f"{shared_dir(spark)}/qtlforge-warehouse/{uuid.uuid4().hex}").rstrip("/"))
        if self._notes.newest()[1] is not None:
            raise FileExistsError(f"{self.root} holds a warehouse; open it with Warehouse.open")
        self._register()

    @classmethod
    def open(cls, spark: SparkSession, root: str, tables_dir: str | None = None) -> Warehouse:
        """The warehouse that an earlier session left in ``root``, as it is.

        Its tables are read where they lie; nothing is built or changed by opening it.
        ``tables_dir`` names the delivered tables, needed only to build or load more.
        """
        wh = cls.__new__(cls)
        wh._start(spark, tables_dir, root.rstrip("/"))
        wh._change, text = wh._notes.newest()
        if text is None:
            raise FileNotFoundError(f"no warehouse in {root}")
        wh._register()
        held = json.loads(text)
        wh._loads = held["loads"]
        wh._slices = {(s, t): (load, datetime.fromisoformat(at)) for s, t, load, at in held["slices"]}
        wh._paths = held["paths"]
        for name, schema in held["schemas"].items():
            kind = StructType.fromJson(schema)
            if name == "fact_qtl" and name not in wh._paths:
                wh._show_slices(kind)
                continue
            path = wh._paths[name] if name in wh._paths else held["old"][name]
            wh._frames[name] = spark.read.schema(kind).parquet(path).select(*kind.names)
            spark.sql(f"CREATE OR REPLACE VIEW {wh.database}.{name} AS {_view_sql(wh._frames[name], path)}")
        wh._old = held["old"]
        return wh

    def _start(self, spark: SparkSession, tables_dir: str | None, root: str) -> None:
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root
        self.database = "qtlforge_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self._frames: dict[str, DataFrame] = {}
        self._paths: dict[str, str] = {}
        self._old: dict[str, str] = {}
        self._lock = threading.RLock()
        # The association loads so far; and by (source, tissue) slice, the load and the delivery that it comes from.
        self._loads = 0
        self._slices: dict[tuple[int, int], tuple[int, datetime]] = {}
        self._notes, self._change = Notes(spark, f"{root}/_tables"), 0

    def _register(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")

    def _note(self) -> None:
        """Write down what the warehouse holds now."""
        held = {
            "loads": self._loads,
            "slices": [(s, t, load, at.isoformat()) for (s, t), (load, at) in sorted(self._slices.items())],
            "paths": self._paths,
            "old": self._old,
            "schemas": {name: frame.schema.jsonValue() for name, frame in self._frames.items()},
        }
        self._notes.add(self._change + 1, json.dumps(held))
        self._change += 1

    @property
    def inputs(self) -> Inputs:
        """The delivered tables."""
        if self.tables_dir is None:
            raise ValueError("the warehouse was opened without a folder of delivered tables")
        return Inputs(self.spark, self.tables_dir)

    # --- storage ---------------------------------------------------------

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        keep_old: bool = False,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and switch readers to it."""
        with self._lock:
            version = 1 + sum(1 for k in self._paths if k == name or k.startswith(f"{name}@"))
            path = f"{self.root}/{name}/v{version}"
            out = prepare(df) if prepare else df
            writer = out.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            old = self._paths.get(name)
            if keep_old and old:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self.database}.{name}_old AS {_view_sql(self._frames[name], old)}"
                )
                self._frames[f"{name}_old"], self._old[f"{name}_old"] = self._frames[name], old
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {_view_sql(df, path)}")
            if old:
                self._paths[f"{name}@{version - 1}"] = old
            self._paths[name] = path
            frame = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
            self._frames[name] = frame
            self._note()
            return frame

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to the current version of ``name`` (new files only)."""
        with self._lock:
            path = self._paths[name]
            df.select(*self._frames[name].columns).write.mode("append").parquet(path)
            frame = self.spark.read.schema(self._frames[name].schema).parquet(path).select(*self._frames[name].columns)
            self._frames[name] = frame
            return frame

    def adopt(self, name: str, df: DataFrame, path: str) -> DataFrame:
        """Take ``df``, stored in ``path`` already, as the current version of ``name`` without copying it."""
        with self._lock:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {_view_sql(df, path)}")
            self._paths[name], self._frames[name] = path, df
            self._note()
            return df

    def table(self, name: str) -> DataFrame:
        """A written table, built on first use."""
        with self._lock:
            if name not in self._frames:
                builder = getattr(self, f"_build_{name}", None)
                if builder is None:
                    raise KeyError(f"unknown warehouse table {name!r}")
                builder()
            return self._frames[name]

    def build(self, name: str) -> DataFrame:
        """Build a table from the delivered ones, also where it is written already."""
        with self._lock:
            if name == "fact_qtl":
                self._build_qtl_file_inventory()
            getattr(self, f"_build_{name}")()
            return self._frames[name]

    # --- builds ----------------------------------------------------------

    def _build_dim_data_source(self) -> None:
        self.publish("dim_data_source", dims.build_dim_data_source(self.inputs.qtl_raw, self.inputs.gct_lines))

    def _build_dim_tissue(self) -> None:
        self.publish("dim_tissue", dims.build_dim_tissue(self.inputs.sample_attributes, self.inputs.tissue_fixes))

    def _build_matrix_headers(self) -> None:
        self.publish("matrix_headers", dims.matrix_headers(self.inputs.gct_lines))

    def _build_matrix_samples(self) -> None:
        self.publish("matrix_samples", dims.matrix_samples(self.inputs.gct_lines, self.table("matrix_headers")))

    def gene_lines(self) -> DataFrame:
        return dims.matrix_gene_lines(self.inputs.gct_lines, self.table("matrix_headers"))

    def _build_dim_gene(self) -> None:
        self.publish("dim_gene", dims.build_dim_gene(self.gene_lines(), self.inputs.gene_annotation))

    def sample_labels(self, apply_fixes: bool = True) -> DataFrame:
        fixes = self.inputs.tissue_fixes if apply_fixes else None
        return dims.repaired_sample_labels(self.inputs.sample_attributes, fixes)

    def _build_sample_tissue_map(self) -> None:
        self.publish(
            "sample_tissue_map",
            expr.sample_tissue_map(self.table("matrix_samples"), self.sample_labels(), self.table("dim_tissue")),
        )

    def _build_sample_tissue_map_unfixed(self) -> None:
        self.publish(
            "sample_tissue_map_unfixed",
            expr.sample_tissue_map(
                self.table("matrix_samples"), self.sample_labels(apply_fixes=False), self.table("dim_tissue")
            ),
        )

    def _build_gwas_located(self) -> None:
        from qtlforge.plans.gwas import locate_gwas_snps

        self.publish("gwas_located", locate_gwas_snps(self.inputs.gwas_stats, self.inputs.snp_positions))

    def _build_gwas_loci(self) -> None:
        from qtlforge.plans.loci import GENOME_WIDE_P, greedy_loci

        located = self.table("gwas_located")
        self.publish("gwas_loci", greedy_loci(located.where((F.col("p") >= 0) & (F.col("p") < GENOME_WIDE_P))))

    def _build_dim_gene_rekeyed(self) -> None:
        self.publish("dim_gene_rekeyed", dims.rekey_dim_gene(self.inputs.qtl_legacy, self.inputs.gene_annotation))

    def _build_qtl_file_inventory(self) -> None:
        self.publish(
            "qtl_file_inventory",
            qtl_load.qtl_file_inventory(self.inputs.qtl_raw, self.table("dim_tissue")),
        )

    def _build_fact_qtl(self) -> None:
        self._slices = {}
        self._frames.pop("loaded_files", None)
        self._load_slices(self.inputs.qtl_raw, self.table("qtl_file_inventory"))

    def _build_qtl_load_rejects(self) -> None:
        self.table("fact_qtl")  # the load writes both

    def redeliver(self, qtl_raw: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
        """Load further association files into ``fact_qtl``.

        Each (source, tissue) slice among them replaces what the fact held of it,
        chromosomes that are no longer delivered included, unless the fact holds a later
        delivery.  The folders of other slices are not touched.  ``qtl_load_rejects``
        then has the refused rows of the files that the fact comes from, and of files
        without a tissue.  Loading the same files again changes nothing.

        ``overrides`` (file_path, tissue_id) gives tissues to files whose names match
        none or several."""
        with self._lock:
            self.table("fact_qtl")
            files = qtl_load.qtl_file_inventory(qtl_raw, self.table("dim_tissue"), overrides)
            return self._load_slices(qtl_raw, self.publish("redelivered_files", files))

    def _load_slices(self, qtl_raw: DataFrame, inventory: DataFrame) -> DataFrame:
        """Write the slices of the delivered files as a load of their own, then switch readers to them."""
        self._loads += 1
        inventory = qtl_load.with_source_ids(inventory, self.table("dim_data_source"))
        latest = inventory.where(F.col("source_id").isNotNull() & F.col("is_latest"))
        found = {(s, t): at for s, t, at in latest.select("source_id", "tissue_id", "delivered_at").distinct().collect()}
        late = [k for k, at in found.items() if k in self._slices and at < self._slices[k][1]]
        if late:
            slice_ = F.coalesce(F.concat_ws("/", "source_id", "tissue_id").isin([f"{s}/{t}" for s, t in late]), F.lit(False))
            inventory = inventory.withColumn("is_latest", F.col("is_latest") & ~slice_)
        slices = {k: (self._loads, at) for k, at in found.items() if k not in late}
        # Written once, so that the fact and the refused rows need no second look at the delivery.
        path = f"{self.root}/_parsed/load={self._loads}-{uuid.uuid4().hex}"
        parsed = qtl_load.parsed_rows(qtl_raw, inventory)
        parsed.write.parquet(path)
        parsed = self.spark.read.schema(parsed.schema).parquet(path)
        fact = qtl_load.fact_rows(parsed, self.table("dim_gene"))
        laid_out = layout_fact_qtl(fact, _stored_bytes(qtl_raw), len(slices))
        laid_out.write.partitionBy("source_id", "tissue_id", "chromosome").parquet(f"{self.root}/fact_qtl_slices/load={self._loads}")
        self._slices |= slices
        self._write_rejects(qtl_load.refused_rows(parsed), inventory, slices)
        remove_folder(self.spark, path)
        if whole := self._paths.pop("fact_qtl", None):
            self._paths[f"fact_qtl@load{self._loads}"] = whole
        self._show_slices(fact.schema)
        self._note()
        return self._frames["fact_qtl"]

    def _write_rejects(self, rejects: DataFrame, inventory: DataFrame, slices: dict) -> None:
        """Replace the refused rows of the given files, and of files whose slices were replaced."""
        files = inventory.select("file_path", "delivered_at", "source_id", "tissue_id")
        if "loaded_files" in self._frames:
            replaced = F.concat_ws("/", "source_id", "tissue_id").isin([f"{s}/{t}" for s, t in slices])
            before = self.table("loaded_files").join(files, ["file_path", "delivered_at"], "left_anti")
            before = before.where(F.col("tissue_id").isNull() | F.col("source_id").isNull() | ~replaced)
            rejects = self.table("qtl_load_rejects").join(before, ["file_path", "delivered_at"], "left_semi").unionByName(rejects)
            files = before.unionByName(files)
        self.publish("qtl_load_rejects", rejects)
        self.publish("loaded_files", files)

    def _show_slices(self, schema: StructType) -> None:
        """Point readers of the association fact at the load that each slice comes from."""
        by_load: dict[int, list[str]] = {}
        for (source, tissue), (load, _) in sorted(self._slices.items()):
            by_load.setdefault(load, []).append(f"'{source}/{tissue}'")
        current = " OR ".join(
            f"load = {load} AND concat_ws('/', source_id, tissue_id) IN ({', '.join(held)})" for load, held in by_load.items()
        ) or "false"
        path = f"{self.root}/fact_qtl_slices"
        stored = self.spark.read.schema(StructType([*schema, StructField("load", IntegerType())])).parquet(path)
        frame = stored.where(current).select(*schema.names)
        if not frame.isEmpty():  # a view takes its columns from the files
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.fact_qtl AS {_view_sql(frame, path)} WHERE {current}")
        self._frames["fact_qtl"] = frame

    def _build_peak_windows(self) -> None:
        from qtlforge.plans.gwas import peak_windows

        self.publish("peak_windows", peak_windows(self.table("gwas_located"), self.inputs.search_regions))

    def matched_gene_lines(self) -> DataFrame:
        return expr.matched_gene_lines(self.gene_lines(), self.table("dim_gene"))

    def resolved_samples(self, sample_map: DataFrame) -> DataFrame:
        return expr.resolved_sample_columns(self.table("matrix_samples"), sample_map, self.table("dim_data_source"))

    def _build_fact_expr(self) -> None:
        cells = expr.expression_cells(self.matched_gene_lines(), self.resolved_samples(self.table("sample_tissue_map")))
        self.publish("fact_expr", cells, prepare=layout_fact_expr)

    def _build_gene_profiles(self) -> None:
        from qtlforge.plans.profiles import gene_profiles

        self.publish("gene_profiles", gene_profiles(self.table("fact_expr"), self.table("dim_gene")))

    def failed_samples(self) -> DataFrame:
        """Matrix samples the expression load could not resolve, with the reason."""
        return self.table("sample_tissue_map").where(F.col("status") != expr.STATUS_OK)


# Delivered bytes that one file of the association fact stands for, about.
FILE_BYTES = 256 << 20
# Chromosomes in the fact, and a length that none of them exceeds.
CHROMOSOMES, CHROMOSOME_LENGTH = 22, 250_000_000


def _stored_bytes(df: DataFrame) -> int:
    """The size of ``df`` as the planner knows it: for a scan, that of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def layout_fact_qtl(fact: DataFrame, size: int, slices: int) -> DataFrame:
    """Shuffle rows by folder (slice and chromosome) and sort them by position,
    for row-group skipping.

    A folder's positions are cut into stretches, more of them the larger the
    delivery (``size`` bytes in ``slices`` slices) is, down to 1 Mb.  Adaptive
    execution merges small partitions and splits those that a hot gene fills."""
    stretches = min(250, 1 + size // (FILE_BYTES * CHROMOSOMES * max(1, slices)))
    stretch = F.floor(F.col("build_37_pos") / F.lit(-(-CHROMOSOME_LENGTH // stretches)))
    folder = ["source_id", "tissue_id", "chromosome"]
    spread = fact.withColumn("_stretch", stretch).hint("rebalance", *folder, "_stretch")
    return spread.sortWithinPartitions(*folder, "build_37_pos", "gene_id").drop("_stretch")


# Neighbouring genes that are written together.
GENE_BIN = 64


def layout_fact_expr(fact: DataFrame) -> DataFrame:
    """Bring neighbouring genes together and sort by gene and tissue, the keys of
    expression lookups, so that a lookup of a few genes skips almost every row group.

    Adaptive execution sizes the partitions by the data that reach them; the matrix is
    unpivoted once only, as no key is sampled first."""
    spread = fact.withColumn("_bin", F.floor(F.col("gene_id") / F.lit(GENE_BIN))).hint("rebalance", "_bin")
    return spread.sortWithinPartitions("gene_id", "tissue_id", "source_id", "sample_id").drop("_bin")


_REGISTRY: dict[tuple, Warehouse] = {}
_REGISTRY_LOCK = threading.Lock()


def _fingerprint(spark: SparkSession, tables_dir: str) -> tuple:
    return tuple((name, file_marks(spark, table_path(tables_dir, name))) for name in sorted(schemas.INPUTS))


def warehouse_for(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The session's warehouse for a folder of inputs, built once and reused
    by every query of the session (rebuilt when the input files change)."""
    where = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    key = (spark.sparkContext.applicationId, where, _fingerprint(spark, tables_dir))
    with _REGISTRY_LOCK:
        wh = _REGISTRY.get(key)
        if wh is None:
            wh = Warehouse(spark, tables_dir)
            _REGISTRY[key] = wh
        return wh
