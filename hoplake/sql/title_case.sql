-- A place name without outer spaces and with each space-separated word capitalised.
array_to_string(
    list_transform(string_split(lower(trim($input, ' ')), ' '), lambda word: upper(word[1:1]) || word[2:]),
    ' '
)
