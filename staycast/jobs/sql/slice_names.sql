SELECT unnest(['train', 'val', 'test']) AS slice
