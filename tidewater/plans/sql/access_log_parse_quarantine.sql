-- Typed fields of the well-formed combined-format access-log lines.
SELECT ip, ts, method, path, status, bytes, agent FROM {{_access_parsed}} p
