-- uses: named_fragments
SELECT * FROM named_fragments WHERE rating = 0.5
