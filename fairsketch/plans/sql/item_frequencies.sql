WITH {{items}}
SELECT item, freq FROM freqs
