-- The rows of {source} whose timestamp is a real time in wire form.
SELECT *, try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS bar_time
FROM {source}
WHERE strftime(bar_time, '%Y-%m-%d %H:%M:%S') = timestamp
