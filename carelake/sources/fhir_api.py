"""FHIR search API as a Spark Python Data Source (``format("fhir_search")``).

Each (resource type, ``_lastUpdated`` slice) is one input partition, fetched on an
executor: the first request carries ``_count`` and the ``gt``/``le`` bounds, then next
links are followed while they stay on the first page's origin. A repeated URL ends the
partition instead of looping. Rows are (resource_type, page_url, position, resource)
with the requested type and the resource JSON text; envelopes are built by Spark
afterwards.

Options:
  base_url            server root, e.g. https://host/r4 (required)
  types               comma-separated resource types (default: the five clinical types)
  page_size           ``_count`` of the first request (default 200)
  last_updated_since  lower bound, exclusive (optional)
  last_updated_until  upper bound, inclusive (optional; needed for slices)
  slices              number of equal time slices between the bounds (default 1)
  token               bearer token sent only to the server's own origin
  timeout             seconds per request (default 30)
"""

from __future__ import annotations

import json
import re
import urllib.parse
import urllib.request
from datetime import datetime, timezone

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

DEFAULT_TYPES = "Patient,Encounter,Condition,Observation,MedicationRequest"


def _origin(url: str) -> str:
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", url or "")
    return m.group(1).lower() if m else ""


def _next_link(bundle: dict) -> str | None:
    for link in bundle.get("link") or []:
        rel = link.get("rel")
        if rel == "next" or (rel is None and link.get("relation") == "next"):
            return link.get("url")
    return None


class HttpTransport:
    def __init__(self, token: str | None, timeout: float):
        self.token, self.timeout = token, timeout

    def get(self, url: str) -> dict:
        req = urllib.request.Request(url, headers={"Accept": "application/fhir+json"})
        if self.token:
            # Not sent again when the server redirects, which may lead to another host.
            req.add_unredirected_header("Authorization", f"Bearer {self.token}")
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))


class SlicePartition(InputPartition):
    def __init__(self, resource_type: str, lower: str | None, upper: str | None):
        super().__init__((resource_type, lower, upper))
        self.resource_type, self.lower, self.upper = resource_type, lower, upper


def _slices(lower: str | None, upper: str | None, n: int) -> list[tuple[str | None, str | None]]:
    if n <= 1 or lower is None or upper is None:
        return [(lower, upper)]
    lo = datetime.fromisoformat(lower.replace("Z", "+00:00"))
    hi = datetime.fromisoformat(upper.replace("Z", "+00:00"))
    step = (hi - lo) / n
    bounds = [lo + step * i for i in range(n)] + [hi]
    fmt = [b.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ") for b in bounds]
    return list(zip(fmt[:-1], fmt[1:]))


class FhirSearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.base = options["base_url"].rstrip("/")

    def partitions(self):
        types = [t.strip() for t in self.options.get("types", DEFAULT_TYPES).split(",") if t.strip()]
        slices = _slices(self.options.get("last_updated_since"), self.options.get("last_updated_until"),
                         int(self.options.get("slices", "1")))
        return [SlicePartition(t, lo, hi) for t in types for lo, hi in slices]

    def _transport(self):
        return HttpTransport(self.options.get("token"), float(self.options.get("timeout", "30")))

    def _broken(self, why: str) -> None:
        """A chain of pages that does not end properly fails the scan."""
        raise ValueError(f"the search result is incomplete: its next page is {why}")

    def read(self, partition: SlicePartition):
        transport = self._transport()
        params = [("_count", self.options.get("page_size", "200"))]
        if partition.lower:
            params.append(("_lastUpdated", f"gt{partition.lower}"))
        if partition.upper:
            params.append(("_lastUpdated", f"le{partition.upper}"))
        url = f"{self.base}/{partition.resource_type}?" + urllib.parse.urlencode(params, safe=":")
        home, seen = _origin(url), set()
        while url:
            if url in seen or _origin(url) != home:
                self._broken(f"{'a loop' if url in seen else 'another host'}: {url}")
                return
            seen.add(url)
            bundle = transport.get(url)
            for pos, entry in enumerate(bundle.get("entry") or []):
                res = (entry or {}).get("resource")
                if res is None:
                    continue
                text = res if isinstance(res, str) else json.dumps(res, ensure_ascii=False)
                yield (partition.resource_type, url, pos, text)
            try:
                url = _next_link(bundle)
            except AttributeError:
                self._broken(f"an unreadable link on {url}")
                return


class FhirSearchDataSource(DataSource):
    @classmethod
    def name(cls):
        return "fhir_search"

    def schema(self):
        return "resource_type string, page_url string, position int, resource string"

    def reader(self, schema):
        return FhirSearchReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(FhirSearchDataSource)
