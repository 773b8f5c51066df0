SELECT *, if(position < 4 * count(*) OVER () // 5, 'train', 'test') AS split FROM chronological_index
