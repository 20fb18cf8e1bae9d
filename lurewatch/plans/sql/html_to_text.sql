SELECT page_id,
    regexp_replace(regexp_replace(regexp_replace(html,
        '<script[^>]*>.*?</script>|<style[^>]*>.*?</style>', '', 'gsi'),
        '<br[\t-\r\x1c-\x1f\x85\p{Z}]*/?>', chr(10), 'gi'),
        '<[^>]+>', '', 'g') AS plain_text,
    length(plain_text) AS n_chars
FROM pages
