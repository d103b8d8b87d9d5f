"""Brute-force Python parsing of landed lines and manifests, to test the Spark parsers against."""

from __future__ import annotations

import csv
import hashlib
import json
from collections import defaultdict

TXN = ["transaction_id", "user_id", "merchant_id", "channel", "transaction_type", "amount", "currency",
       "transaction_date", "status", "reference_id"]
MER = ["merchant_id", "merchant_name", "category", "country", "affiliation_date", "status", "risk_level"]
USR = ["user_id", "full_name", "document_id", "email", "phone", "country", "segment", "registration_date"]


def fingerprint(values) -> str:
    return hashlib.sha256("||".join(v for v in values if v is not None).encode("utf-8")).hexdigest()


def _files(rows, feed):
    files = defaultdict(list)
    for file_path, f, line_no, line in rows:
        if f == feed:
            files[file_path].append((line_no, line))
    return {k: [l for _, l in sorted(v)] for k, v in files.items()}


def parse_delimited(rows, feed, fields, sep):
    out = []
    for path, lines in _files(rows, feed).items():
        for i, line in enumerate(lines):
            if i == 0 or line.strip() == "":
                continue
            values = next(csv.reader([line], delimiter=sep, quotechar='"', doublequote=True))
            values = (values + [None] * len(fields))[: len(fields)]
            values = [None if v == "" else v for v in values]
            out.append(tuple(values) + (path, fingerprint(values)))
    return out


def _obj(text, fields):
    try:
        o = json.loads(text)
    except ValueError:
        return [None] * len(fields)
    if not isinstance(o, dict):
        return [None] * len(fields)
    return [None if o.get(f) is None else (o[f] if isinstance(o[f], str) else json.dumps(o[f])) for f in fields]


def parse_json(rows, feed, fields):
    out = []
    for path, lines in _files(rows, feed).items():
        if lines and lines[0] in ("[", "{"):
            doc = "\n".join(lines)
            try:
                o = json.loads(doc)
            except ValueError:
                o = None
            if isinstance(o, list):
                items = [[x.get(f) if isinstance(x.get(f), str) or x.get(f) is None else json.dumps(x.get(f))
                          for f in fields] for x in o if isinstance(x, dict)]
            else:
                items = [_obj(doc, fields)]
        else:
            items = [_obj(line, fields) for line in lines if line.strip() != ""]
        for values in items:
            out.append(tuple(values) + (path, fingerprint(values)))
    return out
