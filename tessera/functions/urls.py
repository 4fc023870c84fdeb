"""Fields taken from portal page URLs and province sub-domains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Province sub-domain codes of the portal and the province each one serves.
PROVINCE_SUBDOMAINS = {
    "ah": "安徽", "bj": "北京", "fj": "福建", "gs": "甘肃", "gd": "广东", "gx": "广西",
    "gz": "贵州", "hainan": "海南", "hebei": "河北", "henan": "河南", "hlj": "黑龙江",
    "hubei": "湖北", "hunan": "湖南", "jl": "吉林", "js": "江苏", "jx": "江西", "ln": "辽宁",
    "nmg": "内蒙古", "nx": "宁夏", "qh": "青海", "sd": "山东", "shanxi": "山西", "sx": "陕西",
    "sh": "上海", "sc": "四川", "tj": "天津", "xz": "西藏", "xj": "新疆", "yn": "云南",
    "zj": "浙江", "cq": "重庆",
}


def url_parts(url: Column | str) -> Column:
    """``url`` with every '//' made '/', split on '/' (zero-based parts)."""
    u = F.col(url) if isinstance(url, str) else url
    return F.split(F.regexp_replace(u, "//", "/"), "/")


def url_fields(url: Column | str) -> dict[str, Column]:
    """Region code (part 1 up to its first '.'), price type (part 2) and the
    six-character month between 't_d' and '_p1' of part 3 (else NULL)."""
    parts = url_parts(url)
    s1, s2, s3 = F.get(parts, 1), F.get(parts, 2), F.get(parts, 3)
    region = F.substring_index(s1, ".", 1)
    start = F.instr(s3, "t_d")
    rest = F.substring(s3, start + 3, F.length(s3))
    stop = F.instr(rest, "_p1")
    token = F.substring(rest, F.lit(1), stop - 1)
    month = F.when((start > 0) & (stop > 0) & (F.length(token) == 6), token)
    return {"region_code": region, "price_type": s2, "month": month}


def province_of_subdomain(code: Column | str) -> Column:
    """Province name of a sub-domain code, '' when unknown."""
    c = F.col(code) if isinstance(code, str) else code
    mapping = F.create_map(*[F.lit(x) for kv in PROVINCE_SUBDOMAINS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, c), F.lit(""))
