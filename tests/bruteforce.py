"""Plain-Python statements of job semantics, used to test the Spark jobs on small tables."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq

ISO_INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$")


def rows(source_dir, name):
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def load(text):
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        return None


def resources(source_dir, ok_only=True):
    for p in rows(source_dir, "fhir_pages"):
        if ok_only and p["http_status"] != 200:
            continue
        for pos, e in enumerate(p["entry"] or []):
            if e is not None and e["resource"] is not None:
                yield p, pos, e["resource"]


def is_int_text(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return True
    return isinstance(v, str) and re.fullmatch(r"[+-]?\d{1,18}", v) is not None


def instant(v):
    if not isinstance(v, str) or not ISO_INSTANT.match(v):
        return None
    t = v.replace("Z", "+00:00")
    if re.search(r"[+-]\d{4}$", t):
        t = t[:-2] + ":" + t[-2:]
    try:
        return dt.datetime.fromisoformat(t).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def dead_letter(source_dir):
    out = []
    for p, pos, text in resources(source_dir):
        obj = load(text)
        if not isinstance(obj, dict):
            out.append((p["page_id"], pos, p["requested_type"], "", "bad_json"))
            continue
        rid = obj.get("id")
        rid_s = rid if isinstance(rid, str) else ""
        meta = obj.get("meta") if isinstance(obj.get("meta"), dict) else {}
        ver, upd = meta.get("versionId"), meta.get("lastUpdated")
        if not isinstance(rid, str) or not rid.strip():
            reason = "missing_id"
        elif obj.get("resourceType") != p["requested_type"]:
            reason = "wrong_type"
        elif (ver is not None and not is_int_text(ver)) or (upd is not None and instant(upd) is None):
            reason = "bad_cast"
        else:
            reason = None
        out.append((p["page_id"], pos, p["requested_type"], rid_s, reason))
    return out


def patient_ref(ref):
    if not isinstance(ref, str) or "Patient/" not in ref:
        return None
    return ref.rsplit("Patient/", 1)[1].split("/", 1)[0]


def get(obj, *path):
    for k in path:
        if isinstance(k, int):
            if not isinstance(obj, list) or len(obj) <= k:
                return None
        elif not isinstance(obj, dict):
            return None
        obj = obj[k] if isinstance(k, int) else obj.get(k)
    return obj


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float, str)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def version(obj):
    v = get(obj, "meta", "versionId")
    return int(v) if is_int_text(v) else None


def stage_observation(source_dir):
    out = []
    for p, pos, t in resources(source_dir):
        obj = load(t)
        if p["requested_type"] != "Observation" or not isinstance(obj, dict) or obj.get("resourceType") != "Observation":
            continue
        val = get(obj, "valueQuantity", "value")
        val = float(val) if isinstance(val, (int, float)) and not isinstance(val, bool) else None
        out.append((p["page_id"], pos, text(obj.get("id")), patient_ref(get(obj, "subject", "reference")),
                    text(get(obj, "code", "coding", 0, "code")), val, text(get(obj, "valueQuantity", "unit")),
                    text(obj.get("valueString")), text(obj.get("effectiveDateTime")), version(obj),
                    instant(get(obj, "meta", "lastUpdated"))))
    return out


def components(field, k):
    parts = field.split("^") if field is not None else []
    return parts[k - 1] if len(parts) >= k else None


ESC = {"F": "|", "S": "^", "T": "&", "R": "~", "E": "\\"}


def decode(s):
    if s is None:
        return None
    return re.sub(r"\\([FSTRE])\\", lambda m: ESC[m.group(1)], s)


def segments(message):
    return [s for s in message.replace("\r\n", "\r").split("\r") if s != ""]


def fields(seg):
    f = seg.split("|")
    if f[0] == "MSH":
        f = [f[0], "|"] + f[1:]
    return f


def winners(source_dir):
    best = {}
    for r in rows(source_dir, "hl7_messages"):
        k = r["message_id"]
        cand = (r["received_at"], r["message"])
        if k not in best or cand < (best[k]["received_at"], best[k]["message"]):
            best[k] = r
    return best


def fld(f, n):
    return f[n] if f is not None and len(f) > n else None


def nz(v):
    return v if v not in ("", None) else None


def mr_id(pid, kinds=("MR",)):
    if pid is None or fld(pid, 3) is None:
        return None
    for rep in fld(pid, 3).split("~"):
        if components(rep, 5) in kinds:
            return nz(components(rep, 1))
    return None


def hl7_observations(source_dir):
    out = []
    for mid, r in winners(source_dir).items():
        segs = [fields(s) for s in segments(r["message"])]
        pid = next((s for s in segs if s[0] == "PID"), None)
        for f in segs:
            if f[0] != "OBX":
                continue
            sid = fld(f, 1)
            sid = int(sid) if sid is not None and re.fullmatch(r"\d{1,9}", sid) else None
            val = fld(f, 5)
            num = float(val) if fld(f, 2) == "NM" and val is not None and re.fullmatch(
                r"[+-]?(\d+(\.\d*)?|\.\d+)", val) else None
            ts = fld(f, 14)
            obs = (dt.datetime.strptime(ts, "%Y%m%d%H%M%S") if ts and re.fullmatch(r"\d{14}", ts) else None)
            out.append((mid, sid, mr_id(pid), nz(decode(components(fld(f, 3), 1))), num,
                        nz(decode(fld(f, 6))), obs))
    return out


def chain_walk(source_dir):
    pages = [p for p in rows(source_dir, "fhir_pages") if p["http_status"] == 200]
    by_extract = {}
    for p in rows(source_dir, "fhir_pages"):
        by_extract.setdefault(p["extract_id"], [])
    for p in pages:
        by_extract[p["extract_id"]].append(p)

    def origin(u):
        m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", u or "")
        return m.group(1).lower() if m else ""

    out = []
    for ex, ps in by_extract.items():
        if not ps:
            out.append((ex, 0, 0, None, None))
            continue
        start = min(ps, key=lambda p: (p["fetched_at"], p["page_id"]))
        home, cur, seen, n_res = origin(start["request_url"]), start, set(), 0
        while True:
            seen.add(cur["page_id"])
            n_res += sum(1 for e in (cur["entry"] or []) if e is not None and e["resource"] is not None)
            links = [lk for lk in (cur["link"] or []) if lk["rel"] == "next" or (lk["rel"] is None and lk["relation"] == "next")]
            if not links or links[0]["url"] is None:
                reason = "complete"
                break
            url = links[0]["url"]
            cands = [p for p in ps if p["request_url"] == url]
            if origin(url) != home:
                reason = "foreign_origin"
                break
            if not cands:
                reason = "missing"
                break
            nxt = max(cands, key=lambda p: (p["fetched_at"], -p["page_id"]))
            if nxt["page_id"] in seen:
                reason = "loop"
                break
            cur = nxt
        out.append((ex, len(seen), n_res, reason, cur["page_id"]))
    return out


def strip(s):
    return s.strip() if s is not None else None


def identity_clusters(source_dir):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    keys = {}
    for r in rows(source_dir, "ehr_patients"):
        pid = strip(r["patient_id"])
        if not pid:
            continue
        parent.setdefault(pid, pid)
        digits = re.sub(r"[^0-9]", "", r["ssn"] or "")
        if len(digits) == 9:
            keys.setdefault("S" + digits, []).append(pid)
        m = strip(r["mrn"])
        if m:
            keys.setdefault("M" + m, []).append(pid)
    for ids in keys.values():
        for other in ids[1:]:
            union(ids[0], other)
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), set()).add(pid)
    return [(pid, min(groups[find(pid)]), len(groups[find(pid)])) for pid in parent]


def stage_patient(source_dir):
    out = []
    for p, pos, t in resources(source_dir):
        obj = load(t)
        if p["requested_type"] != "Patient" or not isinstance(obj, dict) or obj.get("resourceType") != "Patient":
            continue

        def ident(code):
            for i in obj.get("identifier") or []:
                if get(i, "type", "coding", 0, "code") == code:
                    return text(i.get("value")) if isinstance(i, dict) else None
            return None

        def tel(system):
            for x in obj.get("telecom") or []:
                if isinstance(x, dict) and x.get("system") == system:
                    return text(x.get("value"))
            return None

        plan = None
        for e in obj.get("extension") or []:
            if isinstance(e, dict) and e.get("url") == "urn:example:plan-type":
                plan = text(e.get("valueString"))
                break
        lines = get(obj, "address", 0, "line")
        address = ", ".join(lines) if isinstance(lines, list) and lines else None
        out.append((p["page_id"], pos, text(obj.get("id")), ident("MR"), ident("SS"), ident("MB"),
                    text(get(obj, "name", 0, "given", 0)), text(get(obj, "name", 0, "family")),
                    text(obj.get("gender")), text(obj.get("birthDate")), address,
                    text(get(obj, "address", 0, "postalCode")), tel("phone"), tel("email"), plan,
                    version(obj), instant(get(obj, "meta", "lastUpdated"))))
    return out


def hl7_patients(source_dir):
    out = []
    for mid, r in winners(source_dir).items():
        segs = [fields(s) for s in segments(r["message"])]
        msh = next((s for s in segs if s[0] == "MSH"), None)
        pid = next((s for s in segs if s[0] == "PID"), None)
        if pid is None:
            continue
        dob = fld(pid, 7)
        iso = None
        if dob and re.match(r"^\d{8}", dob):
            try:
                iso = dt.datetime.strptime(dob[:8], "%Y%m%d").strftime("%Y-%m-%d")
            except ValueError:
                iso = None
        phone = fld(pid, 13)
        out.append((mid, fld(msh, 9), mr_id(pid), mr_id(pid, ("SS",)),
                    nz(decode(components(fld(pid, 5), 1))), nz(decode(components(fld(pid, 5), 2))), iso,
                    nz(fld(pid, 8)), nz(decode(components(fld(pid, 11), 1))),
                    nz(decode(components(fld(pid, 11), 5))),
                    nz(decode(phone.split("~")[0])) if phone is not None else None))
    return out


def hl7_visits(source_dir):
    out = []
    for mid, r in winners(source_dir).items():
        segs = [fields(s) for s in segments(r["message"])]
        msh = next((s for s in segs if s[0] == "MSH"), None)
        pv1 = next((s for s in segs if s[0] == "PV1"), None)
        pid = next((s for s in segs if s[0] == "PID"), None)
        if pv1 is None or components(fld(msh, 9), 1) != "ADT":
            continue
        ts = fld(msh, 7)
        at = dt.datetime.strptime(ts, "%Y%m%d%H%M%S") if ts and re.fullmatch(r"\d{14}", ts) else None
        out.append((mid, nz(components(fld(msh, 9), 2)), at, mr_id(pid), nz(decode(fld(pv1, 2))),
                    nz(decode(fld(pv1, 3))), nz(decode(fld(pv1, 19)))))
    return out


def date10(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s[:10]):
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None


def current_encounters(source_dir):
    cols = ["patient_id", "admission_date", "discharge_date", "encounter_class", "facility", "charge",
            "source_system"]
    best = {}

    def key(r):
        return (-r["record_version"], -r["extracted_at"].timestamp(),
                *[(0, "") if r[c] is None else (1, r[c]) for c in cols])

    for r in rows(source_dir, "ehr_encounters"):
        k = r["encounter_id"]
        if k not in best or key(r) < key(best[k]):
            best[k] = r
    return best


def readmissions(source_dir, days=30):
    stays = []
    for eid, r in current_encounters(source_dir).items():
        pid = (r["patient_id"] or "").strip() or None
        a, d = date10(r["admission_date"]), date10(r["discharge_date"])
        if r["encounter_class"] == "inpatient" and pid and a and d and d >= a:
            stays.append((eid, pid, a, d))
    out = []
    for eid, pid, a, d in stays:
        cands = sorted((a2, e2) for e2, p2, a2, _ in stays if p2 == pid and e2 != eid and d <= a2)
        nxt = cands[0] if cands and (cands[0][0] - d).days <= days else None
        out.append((eid, pid, d, nxt is not None, nxt[1] if nxt else None, (nxt[0] - d).days if nxt else None))
    return out


SCRUB = re.compile(r"([A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,})|((?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]))"
                   r"|((?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4})"
                   r"|((?<![0-9])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![0-9]))")
PLACE = {1: "[EMAIL]", 2: "[SSN]", 3: "[PHONE]", 4: "[IP]"}


def scrubbed(source_dir):
    out = []
    for r in rows(source_dir, "ehr_patients"):
        n = r["notes"]
        if n is None:
            out.append((r["patient_id"], r["record_version"], r["source_system"], None, 0))
            continue
        s, k = SCRUB.subn(lambda m: PLACE[m.lastindex], n)
        out.append((r["patient_id"], r["record_version"], r["source_system"], s, k))
    return out


def json_kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def schema_drift(source_dir):
    expected = {}
    for r in rows(source_dir, "fhir_schema"):
        expected.setdefault(r["resource_type"], {})[r["field_name"]] = (r["json_type"], r["required"])
    counts = {}
    for _, _, t in resources(source_dir):
        obj = load(t)
        if not isinstance(obj, dict) or obj.get("resourceType") not in expected:
            continue
        rt = obj["resourceType"]
        exp = expected[rt]
        for f, v in obj.items():
            if f not in exp:
                diff = "added"
            elif json_kind(v) != exp[f][0]:
                diff = "type_changed"
            else:
                continue
            counts[(rt, f, diff)] = counts.get((rt, f, diff), 0) + 1
        for f, (_, req) in exp.items():
            if req and obj.get(f) is None:
                counts[(rt, f, "missing_required")] = counts.get((rt, f, "missing_required"), 0) + 1
    return [(rt, f, d, n, d != "added") for (rt, f, d), n in counts.items()]


def latest_versions(source_dir):
    best = {}
    for _, _, t in resources(source_dir):
        obj = load(t)
        if not isinstance(obj, dict) or not isinstance(obj.get("resourceType"), str):
            continue
        rid = obj.get("id")
        if not isinstance(rid, str) or not rid.strip():
            continue
        ver = version(obj)
        lu = instant(get(obj, "meta", "lastUpdated"))
        rank = (ver is not None, ver or 0, lu is not None, lu or dt.datetime.min, t.encode("utf-8"))
        k = (obj["resourceType"], rid)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (obj["resourceType"], rid, ver, lu, t))
    return [v for _, v in best.values()]


def hl7_ingest(source_dir):
    copies = {}
    for r in rows(source_dir, "hl7_messages"):
        copies[r["message_id"]] = copies.get(r["message_id"], 0) + 1
    out = []
    for mid, r in winners(source_dir).items():
        segs = [fields(s) for s in segments(r["message"])]
        first = segs[0] if segs else None
        has_msh = first is not None and first[0] == "MSH"
        has_pid = any(s[0] == "PID" for s in segs)
        outcome = "no_msh" if not has_msh else ("no_pid" if not has_pid else "staged")
        out.append((mid, fld(first, 9) if has_msh else None, r["sending_app"], r["received_at"], copies[mid],
                    sum(1 for s in segs if s[0] == "OBX"), outcome))
    return out


def duplicates(source_dir):
    fields = ("mrn", "ssn", "first_name", "last_name", "date_of_birth", "zip_code", "address", "phone",
              "email", "insurance_id")
    groups = {}
    for r in rows(source_dir, "ehr_patients"):
        pid = strip(r["patient_id"])
        if pid:
            groups.setdefault(pid, set()).add(tuple(sorted((k, v if not isinstance(v, bytes) else v.hex())
                                                           for k, v in r.items())))
    out = []
    for pid, rs in groups.items():
        if len(rs) < 2:
            continue
        dicts = [dict(x) for x in rs]
        conflicts = sorted(f for f in fields if len({x[f] for x in dicts if x[f] is not None}) >= 2)
        out.append((pid, len(rs), len({x["source_system"] for x in dicts if x["source_system"] is not None}),
                    tuple(conflicts)))
    return out
