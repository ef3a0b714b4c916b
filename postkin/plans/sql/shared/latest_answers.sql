-- The five best authors from each user's latest like.
SELECT o.* FROM like_offers o JOIN latest_seeds USING (user_id, seed_tweet_id) WHERE rank <= 5
