"""A stand-in for the paged JSON API, used as the reader's transport in tests.

It serves ``rows`` made-up records numbered from 0, honours ``$limit`` and
``$offset``, and appends every request it receives to a log file, because
the reader runs in Python worker processes, not in the test process.
"""

from __future__ import annotations

import json


def serve(url, params, headers, auth, timeout, rows=25, log="", fail_status=None):
    if log:
        with open(log, "a") as fh:
            fh.write(json.dumps({"url": url, "params": params, "headers": headers,
                                 "auth": list(auth) if auth else None, "timeout": timeout}) + "\n")
    if fail_status:
        raise RuntimeError(f"{url} returned HTTP {fail_status}")
    start, limit = int(params["$offset"]), int(params["$limit"])
    return [{"transit_timestamp": "2024-01-01T00:00:00.000", "ridership": i, "station_complex": f"c{i}",
             "payment_method": "contactless", "fare_class_category": "Tap - Standard"}
            for i in range(start, min(start + limit, rows))]
