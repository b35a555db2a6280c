-- Titles with every one-word parenthetical deleted.
SELECT item_id, regexp_replace(title, '\([A-Za-z0-9_]+\)', '', 'g') AS clean_title FROM films
