-- Application ids of inserted comments: movie id, name and epoch seconds with six decimals.
SELECT change_id,
       movie_id || '-' || name || '-' || printf('%d.%06d', epoch_us(date) // 1000000, epoch_us(date) % 1000000) AS derived_id
FROM comment_changes WHERE op = 'insert'
