-- uses: named_fragments
SELECT * FROM named_fragments WHERE rating BETWEEN 1.5 AND 3.5
