-- uses: _published
SELECT * FROM published_latest
