"""Parsing of variant ids such as '16_53800954_T_TTAG_b37'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chromosome names accepted in variant ids and as warehouse chromosomes.
AUTOSOMES = [str(n) for n in range(1, 23)]
MAX_POSITION = "2147483647"


def variant_columns(snp_id: Column) -> dict[str, Column]:
    """Validation and parsed fields of a variant id.

    The id must split on '_' into exactly five fields (chromosome, position,
    A1, A2, genome build); field 1 must be an autosome name exactly and
    field 2 a run of ASCII digits not above 2147483647.  The first failing
    check gives ``reason``; parsed fields are NULL for invalid ids.
    """
    n_fields = F.size(F.split(snp_id, "_", -1))
    chrom = F.split_part(snp_id, F.lit("_"), F.lit(1))
    pos = F.split_part(snp_id, F.lit("_"), F.lit(2))
    digits = F.regexp_replace(pos, r"^0+", "")
    pos_ok = pos.rlike(r"^[0-9]+\z") & (
        (F.length(digits) < len(MAX_POSITION))
        | ((F.length(digits) == len(MAX_POSITION)) & (digits <= F.lit(MAX_POSITION)))
    )
    reason = (
        F.when(n_fields != 5, F.lit("field_count"))
        .when(~chrom.isin(*AUTOSOMES), F.lit("chromosome"))
        .when(~pos_ok, F.lit("position"))
    )
    valid = reason.isNull()
    return {
        "valid": valid,
        "chromosome": F.when(valid, chrom.try_cast("tinyint")),
        "build_37_pos": F.when(valid, pos.try_cast("int")),
        "A1": F.when(valid, F.split_part(snp_id, F.lit("_"), F.lit(3))),
        "A2": F.when(valid, F.split_part(snp_id, F.lit("_"), F.lit(4))),
        "reason": reason,
    }
