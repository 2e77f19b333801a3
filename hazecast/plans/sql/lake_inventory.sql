SELECT path, ds IS NOT NULL AS conforms, if(conforms, layer, NULL) AS layer,
       if(conforms, data_group, NULL) AS data_group, if(conforms, entity, NULL) AS entity, ds,
       'data/' || layer || '/' || data_group || '/' || entity || '/' || ds || '/' AS folder,
       strlen(content) AS size_bytes
FROM lake_files
