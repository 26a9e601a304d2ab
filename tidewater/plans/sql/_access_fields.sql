(SELECT string_split(line, ' ') AS t FROM access_log)
