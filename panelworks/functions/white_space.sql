'^[\x09-\x0d\x1c-\x1f\x85\p{Z}]+|[\x09-\x0d\x1c-\x1f\x85\p{Z}]+$', '', 'g'
