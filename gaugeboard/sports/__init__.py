"""Game results and player statistics, from scraped rows to standings, ratings and leaderboards."""
