(SELECT m[1] AS ip, try_strptime(m[2], '%d/%b/%Y:%H:%M:%S %z') AS ts, m[3] AS method, m[4] AS path,
        m[6]::INTEGER AS status, CASE WHEN m[7] = '-' THEN NULL ELSE m[7]::BIGINT END AS bytes, m[9] AS agent
 FROM (SELECT regexp_extract(line,
         '^([^ ]+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} \+0000)\] "([^ ]+) ([^ ]+) ([^ ]+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"$',
         ['ip', 'ts', 'method', 'path', 'protocol', 'status', 'bytes', 'referrer', 'agent']) AS s
       FROM access_log) x,
      LATERAL (SELECT [s.ip, s.ts, s.method, s.path, s.protocol, s.status, s.bytes, s.referrer, s.agent] AS m) y
 WHERE s.ip <> '')
