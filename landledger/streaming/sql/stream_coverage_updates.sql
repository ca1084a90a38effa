-- uses: latest_updates
SELECT * FROM latest_updates
