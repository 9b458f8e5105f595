-- A lower-cased URL without its scheme and "www.".
regexp_replace(regexp_replace(lower($input), '^https?://', ''), '^www\.', '')
